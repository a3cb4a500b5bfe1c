"""Readers and writers: raw tables, keyed JSON documents, versioned tables, fetches."""
