"""Streaming jobs that update tables as Parquet files land in ``<data_dir>/<table>.parquet``.

Each job keeps its tables and checkpoint in the store at ``out_dir``, and resumes from that
checkpoint when rerun with the same ``out_dir``. Late data is never dropped.
"""
