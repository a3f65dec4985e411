"""Captured server-sent event (SSE) streams: ``capture_id``, ``closed_at``, ``capture_bytes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import literal
from millrace.functions.text import decode_utf8
from millrace.operators.ordered import last_known
from millrace.operators.projection import compute_once, project
from millrace.sources.landing import split_into_blocks, read_landing_folder

# Matches all lines before the next data line, then the rest of its block through the blank line.
_FRAME_PATTERN = r"(?:(?!data[:\n])[^\n]*+\n)*+(?:[^\n]++\n)++\n"


def read_captures(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read each file under ``path`` as a capture, using its relative path as the capture ID."""
    files = read_landing_folder(spark, path, streaming=streaming)
    return files.toDF("capture_id", "closed_at", "capture_bytes")


def _values(lines: str, field: str, char_class: str = r"[^\n]") -> str:
    return f"regexp_extract_all({lines}, {literal(rf'(?md)^{field}(?:: ?+({char_class}*+))?$')})"


def parse_frames(captures: DataFrame) -> DataFrame:
    """Parse batch or streaming captures into one row per complete SSE block with a data line.

    ``frame_no`` starts at 1, ``event_data`` concatenates the data lines, and ``event_name``
    defaults to ``message``. ``event_id`` is the last ID sent since the previous frame, if any.
    """
    has_bom = "startswith(capture_bytes, X'EFBBBF')"
    text_expr = decode_utf8(
        f"if({has_bom}, substring(capture_bytes, 4), capture_bytes)"
    )
    text_expr = rf"replace(replace({text_expr}, '\r\n', '\n'), '\r', '\n')"
    frames_expr = f"regexp_extract_all(_text, {literal(rf'\G{_FRAME_PATTERN}')}, 0)"
    frames = split_into_blocks(
        captures, "capture_bytes", text_expr, _FRAME_PATTERN
    ).selectExpr(
        "capture_id",
        "closed_at",
        "_before",
        f"posexplode({frames_expr}) AS (position, lines)",
    )
    last_block_expr = r"substring_index(left(lines, length(lines) - 2), '\n\n', -1)"
    event_name_expr = f"try_element_at({_values('block', 'event')}, -1)"
    return project(
        compute_once(frames, "block", last_block_expr),
        "capture_id",
        "closed_at",
        frame_no="_before + position + 1",
        event_id=f"try_element_at({_values('lines', 'id', r'[^\x00\n]')}, -1)",
        event_name=f"coalesce(nullif({event_name_expr}, ''), 'message')",
        event_data=rf"array_join({_values('block', 'data')}, '\n')",
    )


def forward_fill_event_ids(frames: DataFrame) -> DataFrame:
    """Forward-fill ``event_id`` within each capture, as an SSE client tracks the last event ID."""
    filled = last_known(frames, ["capture_id"], ["frame_no"], event_id="event_id")
    return filled.select(frames.columns)
