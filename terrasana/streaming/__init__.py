"""Structured Streaming jobs: raw tables read as streams, results kept in tables.

Each job is a streaming query whose state (aggregations, deduplication) lives
in Spark's state store under the query's checkpoint folder. Every micro-batch
stores only the rows it changed; they are merged into a versioned table once per
run. The checkpoint records which input files were consumed, so a restarted
query resumes where it stopped, and a replayed micro-batch changes nothing.
"""
