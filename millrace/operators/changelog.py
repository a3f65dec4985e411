"""Materialize changelogs as tables.

Each reduction partially aggregates within every task before the shuffle, so hot keys do not cause
skew. Each can also be reapplied to its own output, so a stored table can be updated incrementally
with every batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.sql import case_when, identifier, literal, struct
from millrace.operators.projection import extend, project, summarize

# Offsets order records within a partition; the partition number is only a tiebreaker.
LOG_ORDER = ("log_offset", "partition_no")


def _pick_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [identifier(column) for column in df.columns if column not in keys]
    aggregated = summarize(
        df, *keys, _row=f"{agg_func}({struct(*value_cols)}, {struct(*order_by)})"
    )
    return aggregated.selectExpr(*keys, "_row.*")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest row per key, with all columns."""
    return _pick_row(df, keys, order_by, "max_by")


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the first row per key, with all columns."""
    return _pick_row(df, keys, order_by, "min_by")


def get_top_n_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered in ``rank_col``. ``order_by`` accepts ``DESC``.

    Spark also applies the limit before the shuffle, up to its ``windowGroupLimitThreshold``.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    return extend(df, **{rank_col: f"row_number() OVER ({window})"}).filter(
        f"{rank_col} <= {int(n)}"
    )


def compact(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Return the latest row per key, unless that row is a tombstone (null ``value_col``)."""
    return get_latest_rows(df, keys, order_by).filter(f"{value_col} IS NOT NULL")


def get_latest_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Return the latest non-null value per key for each of ``columns`` independently.

    The ``seen_at`` column records the ``order_by`` position of each value.
    """
    seen_at = struct(**{column: struct(*order_by) for column in columns})
    return merge_latest_values(
        project(df, *keys, *columns, seen_at=seen_at), keys, columns
    )


def merge_latest_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge partial ``get_latest_values`` results into one row per key."""
    latest_exprs = {
        column: f"max({struct(at=f'seen_at.{column}', value=column)}) "
        f"FILTER (WHERE {column} IS NOT NULL)"
        for column in columns
    }
    return project(
        summarize(df, *keys, **latest_exprs),
        *keys,
        **{column: f"{column}.value" for column in columns},
        seen_at=struct(**{column: f"{column}.at" for column in columns}),
    )


def merge(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    Keys must be unique on both sides. ``merge_action`` is ``updated``, ``inserted`` or ``kept``.
    """
    row = struct(
        *(identifier(column) for column in target.columns if column not in keys)
    )
    joined = project(target, *keys, _old=row).join(
        project(source, *keys, _new=row), [*keys], "full"
    )
    action = case_when(
        [("_new IS NULL", "'kept'"), ("_old IS NULL", "'inserted'")], "'updated'"
    )
    merged = project(joined, *keys, _row="coalesce(_new, _old)", merge_action=action)
    return merged.selectExpr(*keys, "_row.*", "merge_action")


def lookup(df: DataFrame, **key: object) -> DataFrame:
    """Return the rows matching ``key``: its history in a log, or its current row in a table."""
    return df.filter(
        " AND ".join(f"{name} = {literal(value)}" for name, value in key.items())
    )
