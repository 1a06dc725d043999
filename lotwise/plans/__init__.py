"""Batch jobs.

Every job takes ``(spark, data_dir)``, reads the input tables in that directory and returns a DataFrame. Jobs
that write or publish data also take ``output_dir``, the warehouse root, and return the data they wrote. If
``output_dir`` is omitted, they write to a new directory in shared storage.

Each module has a matching ``<module>_sql.py`` with independent DuckDB reference queries for the tests.
"""
