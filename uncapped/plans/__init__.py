"""Batch jobs.

Each job takes a SparkSession and the source data directory and returns a DataFrame. Jobs that write tables or reports
also take an ``output_root``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
