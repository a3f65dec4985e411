"""Format rows for key-value stores, search indexes, time-series stores and dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.functions.json import to_json_string
from millrace.functions.sql import literal, struct
from millrace.operators.projection import extend


def non_null_map(exprs: Mapping[str, str], data_type: str) -> str:
    """Build a SQL map of the named expressions cast to ``data_type``, omitting null values."""
    entries = (
        f"{literal(name)}, CAST({expr} AS {data_type})" for name, expr in exprs.items()
    )
    return f"map_filter(map({', '.join(entries)}), (name, value) -> value IS NOT NULL)"


def to_hashes(
    df: DataFrame, prefix: str, key: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add ``hash_key``, formatted as ``<prefix>:<key>``, and ``fields``, a map of strings."""
    return extend(
        df,
        hash_key=f"concat({literal(prefix + ':')}, {key})",
        fields=non_null_map(fields, "string"),
    )


def document_id(topic: str, partition: str, offset: str) -> str:
    """Build a ``<topic>+<partition>+<offset>`` document ID so that reindexing is idempotent."""
    return f"concat_ws('+', {literal(topic)}, string({partition}), string({offset}))"


def to_points(
    df: DataFrame, measurement: str, tag_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build time-series points: add ``measurement`` and move columns into ``tags``/``values``."""
    return extend(
        df,
        measurement=literal(measurement),
        tags=non_null_map({column: column for column in tag_cols}, "string"),
        values=non_null_map({column: column for column in value_cols}, "double"),
    ).drop(*tag_cols, *value_cols)


def add_text_tile_columns(df: DataFrame, message: str) -> DataFrame:
    """Add ``message`` and the columns needed to display it on the dashboard's text tile."""
    tiles = extend(df, tile="'text'", tile_key="'tweet'", message=message)
    return extend(tiles, data=to_json_string(struct("message")))


def add_pie_chart_columns(df: DataFrame, title: str) -> DataFrame:
    """Add the columns needed to display the ``counts`` map on the dashboard's pie chart."""
    tiles = extend(df, tile="'pie_chart'", tile_key="'pie'", title=literal(title))
    return extend(tiles, data=to_json_string(struct("title", "counts")))
