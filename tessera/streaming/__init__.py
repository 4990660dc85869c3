"""Structured Streaming jobs for data that arrives over time.

Every job reads arriving Parquet files (a folder or glob), keeps its progress in a
checkpoint, and writes each micro-batch idempotently (a replayed batch overwrites its own
output), so stops, restarts and lost executors neither lose nor repeat data.
"""
