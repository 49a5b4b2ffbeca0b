"""Streaming jobs that incrementally update stored results as Parquet files arrive in a directory.

Each job processes all new files in micro-batches and returns the current result. Rerun it with the
same output path to ingest newer files or resume from its checkpoint. Late data is never dropped:
results do not depend on arrival order or batch boundaries.
"""
