"""Structured Streaming jobs that incrementally update stored tables.

A ``stream_*`` job processes all available input in a data folder in bounded micro-batches and
returns the stored result. When restarted with the same output folder, it resumes where it stopped.
The ``start_*`` functions accept any streaming DataFrames and any trigger.

Late rows are never dropped, so there are no watermarks. Job state is stored in sharded Parquet,
and each micro-batch reads only the shards and id ranges that it needs.
"""
