"""Batch jobs.

Functions that take `(spark, data_dir)` run a job on a `StagingArea` directory of Parquet tables.
Companion functions apply the same logic to DataFrames or plain files. Jobs that write output accept
an `output_dir`, which defaults to scratch storage kept for the lifetime of the application.
"""
