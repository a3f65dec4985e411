"""Jobs that replay recorded time series from a configurable start time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json import to_json_string
from millrace.functions.sql import literal, struct
from millrace.functions.text import parse_as, piece
from millrace.functions.times import from_epoch
from millrace.operators.decoding import Field, decode_delimited
from millrace.operators.projection import compute_once, project
from millrace.operators.replay import rebase_absolute, rebase_gaps, rebase_offsets
from millrace.operators.routing import route_by_condition
from millrace.sinks.topics import to_records
from millrace.sources.landing import (
    extract_data_lines,
    extract_file_lines,
    select_files,
)
from millrace.sources.tables import Tables, read_raw_table, read_table
from millrace.streaming.job import Job, Workspace

_REPLAY_START = datetime(2024, 10, 25)

_ANCHORED_FILES = "recordings/anchor_*.csv"
_ANCHORED_COLUMNS = ("time", "kind", "id", "value", "note")


def _parse_recording_rows(
    files: DataFrame, glob: str, columns: Sequence[str]
) -> DataFrame:
    lines = extract_data_lines(select_files(files, glob))
    return decode_delimited(
        lines, "line", [Field(name) for name in columns], ragged=True
    )


def recording_rebase_gaps(
    spark: SparkSession, data: Tables, *, anchor: datetime = _REPLAY_START
) -> DataFrame:
    """Convert time deltas between consecutive rows to event times, starting from ``anchor``."""
    files = read_table(spark, data, "landed_files")
    rows = _parse_recording_rows(
        files, "recordings/gaps_*.csv", ["gap", "device_id", "reading"]
    )
    rebased = rebase_gaps(rows, ["file_path"], ["row_no"], "gap", anchor)
    return rebased.selectExpr(
        "file_path", "row_no", "event_time", "device_id", "reading"
    )


def recording_rebase_anchor(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    start: datetime = _REPLAY_START,
    skip: timedelta = timedelta(seconds=10),
    kinds: Sequence[str] = ("A", "B"),
) -> DataFrame:
    """Rebase recordings to ``start`` and publish one topic per ``kind``, omitting null fields."""
    metadata_columns = ("file_path", "row_no", "event_time", "route")
    with Job(spark, data, workspace, "recording_rebase_anchor") as job:
        rows = _parse_recording_rows(
            job.raw_stream("landed_files"), _ANCHORED_FILES, _ANCHORED_COLUMNS
        )
        routed = route_by_condition(
            rows, {kind: f"kind = {literal(kind)}" for kind in kinds}
        )
        records = to_records(
            rebase_offsets(routed, "time", start, skip),
            metadata_columns,
            topic="concat('recording-', route)",
            key="id",
            value=to_json_string(struct(*_ANCHORED_COLUMNS), keep_nulls=False),
        )
        topics = job.publish(records)
    return project(
        topics.published(),
        *metadata_columns,
        field_names="array_join(json_object_keys(msg_value), ',')",
        record_json="msg_value",
    )


def recording_fast_forward(
    spark: SparkSession,
    data: Tables,
    *,
    start: datetime = _REPLAY_START,
    forward: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Fast-forward recordings, keeping rows before ``start`` and flagging them as backlog."""
    files = read_table(spark, data, "landed_files")
    rows = _parse_recording_rows(files, _ANCHORED_FILES, _ANCHORED_COLUMNS)
    return project(
        rebase_offsets(rows, "time", start, forward, keep_passed=True),
        "file_path",
        "row_no",
        "event_time",
        is_backlog=f"event_time < {literal(start)}",
        device_id="id",
        reading="value",
    )


def recording_replay_absolute(
    spark: SparkSession,
    data: Tables,
    *,
    glob: str = "logs/*.dat",
    time_field: int = 2,
    start: datetime | None = None,
) -> DataFrame:
    """Compute the replay schedule for CSV logs with epoch-millisecond timestamps.

    Event times are rebased to ``start`` if provided; otherwise the original times are kept.
    """
    lines = extract_file_lines(
        select_files(read_raw_table(spark, data, "landed_files"), glob)
    )
    timestamped = compute_once(
        lines, "epoch_ms", parse_as(piece("line", ",", time_field), "bigint")
    )
    schedule = rebase_absolute(
        timestamped, ["file_path"], from_epoch("epoch_ms", "millis"), start
    )
    return schedule.selectExpr("file_path", "line_no", "event_time", "wait_ms", "line")
