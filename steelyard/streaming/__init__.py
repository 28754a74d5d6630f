"""Structured Streaming jobs that incrementally update tables as rows arrive.

Weighings can arrive days late, so no job sets a watermark and no row is dropped. Counts are held
in Spark's state store, where the key space grows only with time. State that grows with data volume
is stored in tables with small partitions, using writes that are idempotent under batch replay.
"""
