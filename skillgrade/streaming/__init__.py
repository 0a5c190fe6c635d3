"""Structured Streaming jobs that incrementally update stored results as ratings, requests and workbooks arrive.

Each job keeps its history in Spark's keyed state, so a micro-batch never reads the stored results and its cost
depends only on its input size. Late data is always accepted, so there is no watermark. Each micro-batch appends one
partition to plain Parquet tables. Replays after a failure are idempotent, as they detect the existing partition.
"""
