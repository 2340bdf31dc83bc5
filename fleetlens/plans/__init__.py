"""Batch reports and jobs over the stored tables.

Every report is a function ``(spark, root, **parameters) -> DataFrame`` that
reads the tables under ``root`` (``<root>/<table>.parquet``) and returns a
lazily evaluated result. Jobs that write tables take their output paths as
arguments.
"""
