"""Structured Streaming jobs that update tables as files arrive in landing folders.

Each has a `start_*` function that takes streaming DataFrames and returns the running query, and
a `stream_*` job that backfills from the input tables and returns the final table. A query
restarted with the same `output` resumes from the checkpoint stored there.

Accounting must include all late-arriving data, so none of the queries uses a watermark.
"""
