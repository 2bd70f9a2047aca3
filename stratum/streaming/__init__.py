"""Incremental processing of the order-line landing folder with Structured Streaming.

Landing files are read by Spark's file source, whose checkpoint records every
processed file, so a stopped job resumes without gaps or repeats. Jobs that
keep tables current run their per-batch logic in ``foreachBatch`` and store
state as Parquet folders written per batch (idempotent on replay of the same
batch id) or partitions rewritten only where a batch touched them.
"""
