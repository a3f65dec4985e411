"""End-to-end jobs, organized by domain.

A job takes ``(spark, data)``, where ``data`` is the directory of input tables, and returns its
result as a DataFrame. Jobs that persist output also take a ``Workspace``, resume from it, and
return the persisted output. Each domain's ``expected_sql`` defines equivalent DuckDB queries.
"""
