"""Preparation of text corpora for language-model training: filters, deduplication, encoding and packing."""
