"""Counts of unsafe driving events per event type and time window."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.ordered import running_count
from millrace.operators.windows import (
    WINDOW,
    assign_windows,
    filter_recent_windows,
    window_counts,
)
from millrace.plans.fleet.model import ARRIVAL_ORDER, unsafe_events
from millrace.session import temporary_settings
from millrace.sinks.tables import UpdatedTable
from millrace.sinks.topics import LOG_POSITION
from millrace.sources.tables import Tables, read_table
from millrace.streaming.job import Job, Workspace
from millrace.streaming.windows import UpdateCallback, counts_with_grace, materialize

HOUR = timedelta(hours=1)
COUNT_KEY = (*WINDOW, "event_type")

_ARRIVAL_MS = "unix_millis(record_ts)"


def count_unsafe_events(
    tracking: DataFrame,
    epoch_ms: str = _ARRIVAL_MS,
    size: timedelta = HOUR,
    advance: timedelta | None = None,
) -> DataFrame:
    """Count unsafe events per window and event type in a batch or streaming DataFrame."""
    return window_counts(
        unsafe_events(tracking), epoch_ms, ["event_type"], size, advance
    )


def maintain_counts(
    job: Job,
    counts: DataFrame,
    on_update: UpdateCallback | None = None,
    state_partitions: int = 8,
) -> UpdatedTable:
    """Materialize the streaming output of ``count_unsafe_events`` as the ``counts`` table.

    There is no watermark, so late events are never dropped. State grows with the number of
    windows, not with event volume, so a few ``state_partitions`` suffice for any cluster size.
    """
    with temporary_settings(
        job.spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    ):
        return materialize(job, counts, COUNT_KEY, "counts", on_update)


def event_type_hourly_counts(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a table of unsafe event counts per event type and arrival hour."""
    with Job(spark, data, workspace, "event_type_hourly_counts") as job:
        table = maintain_counts(
            job, count_unsafe_events(job.stream("vehicle_tracking"))
        )
    return table.read().drop("batch_id")


def event_type_hopping_counts(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    size: timedelta = HOUR,
    advance: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Maintain a table of unsafe event counts per event type over hopping arrival-time windows."""
    with Job(spark, data, workspace, "event_type_hopping_counts") as job:
        counts = count_unsafe_events(
            job.stream("vehicle_tracking"), size=size, advance=advance
        )
        table = maintain_counts(job, counts)
    return table.read().drop("batch_id")


def recent_hourly_counts(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    now: datetime | None = None,
    look_back: timedelta = timedelta(hours=48),
    zone: str = "CET",
) -> DataFrame:
    """Return stored hourly counts within ``look_back`` before ``now`` (default: current time).

    The table is refreshed first, unless the workspace is read-only.
    """
    return filter_recent_windows(
        event_type_hourly_counts(spark, data, workspace), look_back, zone, now
    )


def hourly_counts_local_report(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Return ``recent_hourly_counts`` for the weekend when European DST ended in 2024."""
    return recent_hourly_counts(spark, data, workspace, now=datetime(2024, 10, 28))


def hourly_counts_with_grace(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    grace: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Maintain hourly unsafe event counts by event time, counting those past ``grace`` separately."""
    with Job(spark, data, workspace, "hourly_counts_with_grace", ordered=True) as job:
        unsafe = unsafe_events(job.stream("vehicle_tracking"))
        table = counts_with_grace(job, unsafe, "event_ms", ["event_type"], HOUR, grace)
    return table.read()


def hourly_count_changelog(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the hourly count changelog: one row per unsafe event with its running count."""
    unsafe = unsafe_events(read_table(spark, data, "vehicle_tracking"))
    windowed = assign_windows(unsafe, _ARRIVAL_MS, HOUR)
    running_counts = running_count(
        windowed, ["win_start", "event_type"], ARRIVAL_ORDER, "nof"
    )
    return running_counts.selectExpr(*LOG_POSITION, "win_start", "event_type", "nof")
