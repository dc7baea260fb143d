"""Predefined queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds two sources and the models that score them; see :mod:`holdfast.queries.tables`.
Queries that write output use a scratch folder under ``spark.checkpoint.dir``. Each query
subpackage includes ``.sql`` files that define the same results in plain SQL.
"""
