"""Spark SQL expression builders.

Each takes column names or expressions as SQL strings and returns a SQL string, so one definition
works with ``selectExpr``, ``where``, ``F.expr`` and the SQL functions in ``registry``.
All expressions run in the JVM and return null on malformed input instead of raising.
"""
