"""Landing zone files, one row per file with ``file_path``, ``modified_at`` and ``file_bytes``.

Whole-file reads make it possible to number lines and to reject a file for a single invalid row.
Spark limits these reads to 2 GB per file; ``millrace.sources.files`` reads larger files in splits.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import array_literal, case_when, literal
from millrace.functions.text import matches, escape_regex, split_lines, decode_utf8
from millrace.operators.decoding import REJECTED, rejection
from millrace.operators.projection import compute_once, extend, project, summarize
from millrace.sources.tables import create_file_stream_reader
from millrace.storage import Location

FILE_NAME = "substring_index(file_path, '/', -1)"

_TEXT = decode_utf8("file_bytes")
_GLOB_WILDCARDS = {"**": "(?s:.*)", "*": "[^/]*"}

# Quoted CSV. Possessive quantifiers keep matching linear and avoid stack overflows on large files.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_ROW = rf"{_FIELD}(?:,{_FIELD})*+"
_ROW_END = r"(?:\r?\n|\z)"
_EMPTY_LINES = r"(?:\r?\n)*+"
# A row with an unterminated quote consumes the rest of the file and captures nothing.
_NEXT_ROW = rf"{_EMPTY_LINES}(?!\z)(?:({_ROW}){_ROW_END}|(?s:.++))"
_NEXT_LINE = r"[^\n]*+(?:\n|\z)"

RECORDS_PER_BLOCK = 8192


def read_landing_folder(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Recursively read the files in a file system folder, with paths relative to that folder."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        create_file_stream_reader(spark).schema(schema) if streaming else spark.read
    )
    files = reader.format("binaryFile").option("recursiveFileLookup", True).load(path)
    depth = Location(spark, path).uri.replace(":///", ":/").count("/") + 1
    return project(
        files,
        file_path=f"regexp_replace(path, '^(?:[^/]*/){{{depth}}}', '')",
        modified_at="modificationTime",
        file_bytes="content",
    )


def select_files(files: DataFrame, glob: str) -> DataFrame:
    """Filter files by path ``glob``. ``**`` matches across path separators; ``*`` does not."""
    parts = re.split(r"(\*\*?)", glob)
    pattern = "".join(_GLOB_WILDCARDS.get(part) or escape_regex(part) for part in parts)
    prefix_filter = f"startswith(file_path, {literal(parts[0])})"
    return files.filter(f"{prefix_filter} AND {matches('file_path', pattern)}")


def split_into_blocks(
    df: DataFrame, content: str, text: str, record_pattern: str, **extra_columns: str
) -> DataFrame:
    """Replace ``content`` with ``_text``, computed by the expression ``text``, and ``_before``.

    Content larger than a quarter of the maximum partition size is split into blocks of complete
    ``record_pattern`` matches, and only those blocks are shuffled across the cluster. ``_before``
    is the number of records in preceding blocks. ``extra_columns`` are computed from the full
    ``_text`` before it is split.
    """
    max_bytes = df.sparkSession._jconf.filesMaxPartitionBytes() // 4
    small_df, large_df = (
        extend(
            compute_once(
                df.filter(f"octet_length({content}) {condition}"), "_text", text
            ),
            **extra_columns,
        )
        for condition in (f"<= {max_bytes}", f"> {max_bytes}")
    )
    block_pattern = literal(rf"\G(?:{record_pattern}){{1,{RECORDS_PER_BLOCK}}}+")
    exploded = large_df.selectExpr(
        "*",
        f"posexplode(regexp_extract_all(_text, {block_pattern}, 0)) AS (_no, _block)",
    )
    blocks = extend(exploded, _text="_block", _before=f"_no * {RECORDS_PER_BLOCK}")
    rebalanced = blocks.drop(content, "_no", "_block").hint(
        "rebalance", "_before", "_text"
    )
    return extend(small_df, _before="0").drop(content).unionByName(rebalanced)


def explode_lines(df: DataFrame, content: str, origin: str, *kept: str) -> DataFrame:
    """Explode a column into one row per non-empty ``line``. ``line_no`` also counts empty lines."""
    lines_expr = f"posexplode({split_lines('_text')}) AS (position, line)"
    blocks = split_into_blocks(df, content, decode_utf8(content), _NEXT_LINE)
    lines = blocks.selectExpr(origin, "_before", *kept, lines_expr).filter("line != ''")
    return lines.selectExpr(origin, "_before + position + 1 AS line_no", "line", *kept)


def extract_file_lines(files: DataFrame, *kept: str) -> DataFrame:
    """Return ``file_path``, ``line_no`` and ``line`` for the non-empty lines of UTF-8 files."""
    return explode_lines(files, "file_bytes", "file_path", *kept)


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Return ``file_path``, ``row_no`` and ``line`` for non-empty lines, skipping file headers."""
    lines_expr = (
        f"posexplode(array_remove({split_lines('_text')}, '')) AS (position, line)"
    )
    blocks = split_into_blocks(files, "file_bytes", _TEXT, _EMPTY_LINES + _NEXT_LINE)
    lines = blocks.selectExpr("file_path", "_before", lines_expr)
    return lines.selectExpr("file_path", "_before + position AS row_no", "line").filter(
        "row_no > 0"
    )


def _cells(row: str) -> str:
    """Return a SQL expression that splits a CSV row into unquoted fields."""
    raw_cells = f"regexp_extract_all(concat({row}, ','), {literal(rf'\G({_FIELD}),')})"
    stripped = f"""regexp_replace(cell, {literal(rf'\A"({_QUOTED})"')}, '$1')"""
    unquoted = f"""if(startswith(cell, '"'), replace({stripped}, '""', '"'), cell)"""
    return f"""if(contains({row}, '"'), transform({raw_cells}, cell -> {unquoted}), split({row}, ','))"""


def parse_csv_records(files: DataFrame, *kept: str) -> DataFrame:
    """Parse CSV files into rows of ``file_path``, ``row_no``, the file's ``header`` and ``cells``.

    The header is row 0. Quoted fields may contain commas, doubled quotes and line breaks. Empty
    lines are skipped. A row with an unterminated quote ends the file and has null ``cells``.
    """
    pattern = literal(rf"\G{_NEXT_ROW}")
    blocks = split_into_blocks(
        files, "file_bytes", _TEXT, _NEXT_ROW, _head=f"regexp_extract(_text, {pattern})"
    )
    rows_expr = f"posexplode(regexp_extract_all(_text, {pattern})) AS (position, _row)"
    with_header = compute_once(blocks, "header", _cells("_head"))
    return project(
        with_header.selectExpr("file_path", "_before", "header", *kept, rows_expr),
        "file_path",
        "_before + position AS row_no",
        "header",
        *kept,
        cells=f"if(_row = '', NULL, {_cells('_row')})",
    )


def find_invalid_csv_files(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_path`` and the first ``rejection`` for each invalid CSV file.

    A valid file has exactly ``columns`` in its header, in any order, the same number of fields in
    every row, and no unterminated quotes.
    """
    rejection_rules = {
        f"row_no = 0 AND sort_array(header) != sort_array({array_literal(columns)})": rejection(
            "wrong_header", f"expected the columns {', '.join(columns)}"
        ),
        "cells IS NULL": rejection("open_quote", "a quoted field is never closed"),
        f"array_size(cells) != {len(columns)}": rejection(
            "wrong_field_count", f"expected {len(columns)} fields per row"
        ),
    }
    rejected = extend(records, rejection=case_when(rejection_rules.items())).filter(
        REJECTED
    )
    return summarize(rejected, "file_path", rejection="min_by(rejection, row_no)")


def select_csv_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop header rows and replace ``header`` and ``cells`` with ``columns`` as strings.

    Columns are resolved by name from each file's header. Empty or missing fields are null.
    """
    column_exprs = {
        column: f"nullif(get(cells, int(array_position(header, {literal(column)})) - 1), '')"
        for column in columns
    }
    passthrough_columns = records.drop("header", "cells").columns
    return project(records.filter("row_no > 0"), *passthrough_columns, **column_exprs)
