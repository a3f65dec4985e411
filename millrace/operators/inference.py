"""Infer schemas from string data and compute column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.sql import case_when, identifier, literal, struct
from millrace.functions.text import parse_as
from millrace.operators.projection import project, summarize

COLUMN_STATS_SCHEMA = """column_no int, column_name string, column_type string, n_rows bigint,
    n_nulls bigint, n_distinct bigint, min_number double, max_number double"""

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
_CANDIDATE_TYPES = ("int", "bigint", "double", "string")


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Append the column number to names that are empty or case-insensitive duplicates."""
    names: list[str] = []
    for column_no, name in enumerate(header, start=1):
        while not name or name.lower() in map(str.lower, names):
            name = f"{name}_{column_no}"
        names.append(name)
    return names


def infer_columns(df: DataFrame, cells_col: str, header: Sequence[str]) -> DataFrame:
    """Expand the ``cells_col`` array into columns, each of the narrowest type that fits all rows.

    Empty and missing cells become null, and all-null columns default to string.
    """
    cell_exprs = {
        name: f"nullif(get({cells_col}, {i}), '')"
        for i, name in enumerate(_deduplicate_column_names(header))
    }

    def build_type_index_expr(cell: str) -> str:
        type_checks = (
            f"{parse_as(cell, data_type)} IS NOT NULL" for data_type in _CANDIDATE_TYPES
        )
        return f"coalesce(max({case_when(zip(type_checks, map(str, range(len(_CANDIDATE_TYPES)))))}), -1)"

    types = [
        _CANDIDATE_TYPES[index]
        for index in df.selectExpr(
            *map(build_type_index_expr, cell_exprs.values())
        ).first()
    ]
    return project(
        df, **dict(zip(cell_exprs, map(parse_as, cell_exprs.values(), types)))
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, name, type, exact counts and numeric min/max."""
    cells, metadata_rows = [], []
    for column_no, (name, data_type) in enumerate(df.dtypes, start=1):
        # Add zero to normalize -0.0 to 0.0.
        value = identifier(name) if data_type == "string" else f"{identifier(name)} + 0"
        numeric = "double(NULL)" if data_type == "string" else f"double({value})"
        cells.append(
            struct(column_no=str(column_no), text=f"string({value})", number=numeric)
        )
        metadata_rows.append(f"({column_no}, {literal(name)}, {literal(data_type)})")
    unpivoted = df.selectExpr(f"inline(array({', '.join(cells)}))")
    value_counts = summarize(unpivoted, "column_no", "text", "number", n="count(*)")
    metadata = df.sparkSession.sql(
        f"VALUES {', '.join(metadata_rows)} t(column_no, name, type)"
    )
    return summarize(
        value_counts.unionByName(metadata, allowMissingColumns=True),
        "column_no",
        column_name="max(name)",
        column_type="max(type)",
        n_rows="coalesce(sum(n), 0)",
        n_nulls="coalesce(sum(n) FILTER (WHERE text IS NULL), 0)",
        n_distinct="count(text)",
        min_number="min(number)",
        max_number="max(number)",
    )
