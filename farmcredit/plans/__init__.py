"""Batch jobs.

Each job takes a SparkSession and the raw data directory, and returns a DataFrame. Jobs that write
tables also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory contains independent reference implementations in plain SQL.
"""
