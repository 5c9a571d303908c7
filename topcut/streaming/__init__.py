"""Structured Streaming jobs that incrementally update tables from Parquet files in an inbox.

Each ``follow_*`` function processes the files added since its last run and returns. Run it on a
schedule or in a loop; it resumes from its checkpoint with exactly-once semantics.
"""
