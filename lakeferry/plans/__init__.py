"""Batch jobs, organized by domain.

Each module defines DataFrame transformations and job entry points, `NAME(spark, data_dir)`, that
apply them to the tables in a data directory. Jobs that write output also take `lake_dir`.
"""
