"""Ready-to-run jobs.

Every job takes a SparkSession, the input table directory and keyword options, and returns a DataFrame. Output
tables are written under ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module of equivalent DuckDB queries, which the tests use as a reference.
"""
