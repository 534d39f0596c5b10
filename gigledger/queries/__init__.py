"""Named queries: functions that take ``(spark, data_dir)`` and return one DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. A query that wraps a job runs it
against a scratch folder and returns its output. Each module has a companion ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
