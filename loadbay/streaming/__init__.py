"""Structured Streaming jobs.

Each job is a class: `start` takes streaming DataFrames from any source and returns the running
queries, and `result` reads the output written so far. A job restarted on the same folder resumes
from its checkpoint. No job uses a watermark, because late-arriving rows must still be processed.

Functions that take `(spark, data_dir)` replay a `StagingArea` table through the corresponding job.
"""
