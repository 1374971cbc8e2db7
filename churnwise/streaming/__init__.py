"""Structured Streaming jobs over arriving weekly loads and scoring requests.

Each job reads a landing folder of Parquet files as a stream and keeps its
progress in a streaming checkpoint, so a stopped job resumes after the last
committed micro-batch. Every micro-batch is written idempotently (replaying
a batch id replaces that batch's output or is skipped), so a batch that ran
but was not yet committed when the job stopped is never applied twice.
"""
