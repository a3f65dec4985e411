"""DataFrame projection, aggregation and union helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import identifier


def _alias_expressions(exprs: dict[str, str]) -> list[str]:
    return [f"{expr} AS {identifier(name)}" for name, expr in exprs.items()]


def project(df: DataFrame, /, *kept: str, **exprs: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the named SQL expressions."""
    return df.selectExpr(*kept, *_alias_expressions(exprs))


def extend(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns using the named SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def summarize(df: DataFrame, /, *keys: str, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(agg_exprs))
    )


def compute_once(df: DataFrame, output_col: str, expr: str) -> DataFrame:
    """Add an expensive column, preventing the optimizer from evaluating it more than once.

    The optimizer inlines a projected expression into every filter that references it. Wrapping
    it in a generator prevents this, while filters on other columns are still pushed down.
    """
    return df.selectExpr("*", f"explode(array({expr})) AS {identifier(output_col)}")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)
