"""Structured Streaming jobs over continuously arriving files.

Counts can arrive days late and must not be dropped, so a watermark on ``hour_ts`` could never
evict state. Jobs keyed by it instead store their state in Parquet tables partitioned by day, and
each micro-batch reads and rewrites only the affected partitions. Batches are idempotent, so they
can be retried after an interruption without losing or duplicating rows.
"""
