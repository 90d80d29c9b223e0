"""Batch jobs.

Each job takes ``(spark, data_dir)``, where ``data_dir`` is a store or a directory of
``<table>.parquet`` files, and returns a DataFrame. Jobs that write also take ``out_dir``, the
target store; if it is omitted, they create a new store in the shared scratch directory.
"""
