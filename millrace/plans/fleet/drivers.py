"""Maintain the truck driver table and use it to enrich tracking events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.registry import register_functions
from millrace.functions.sql import struct
from millrace.functions.times import from_epoch
from millrace.operators.changelog import LOG_ORDER, get_latest_rows
from millrace.operators.joins import enrich_as_of
from millrace.operators.projection import extend, project, summarize, union_all
from millrace.plans.fleet.model import IS_UNSAFE, unsafe_events
from millrace.sinks.tables import AppendTable
from millrace.sinks.topics import LOG_POSITION, to_records
from millrace.sources.database import Poller
from millrace.sources.tables import Tables, read_table
from millrace.storage import Location
from millrace.streaming.job import Job, Workspace
from millrace.streaming.joins import join_changelog, join_current

DRIVER_DETAIL_FIELDS = ("first_name", "last_name", "available")
EVENT_FIELDS = ("vehicle_id", "route_id", "event_type")

_DRIVER_ROW_COLUMNS = tuple(f"driver_row.{name}" for name in DRIVER_DETAIL_FIELDS)


def enriched_records(
    enriched: DataFrame, origin: Sequence[str], fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Build topic records from event ``fields`` and ``DRIVER_DETAIL_FIELDS`` in ``driver_row``."""
    non_key_fields = (name for name in fields if name != "driver_id")
    return to_records(
        enriched,
        origin,
        topic="'problematic_driving_and_driver'",
        key="driver_id",
        value=struct("driver_id", *_DRIVER_ROW_COLUMNS, *non_key_fields),
    )


def publish_with_driver(
    job: Job,
    events: DataFrame,
    build_records: Callable[[DataFrame], DataFrame],
    name: str = "topics",
) -> AppendTable:
    """Enrich events with the current ``driver_row`` (null for unknown drivers) and publish them.

    The job streams the changelog, so it picks up new and updated drivers without a restart.
    """
    topic = AppendTable(job.folder / name)

    def publish_batch(enriched: DataFrame, batch_id: int) -> None:
        topic.append(build_records(enriched), batch_id)

    changes = job.stream("driver_changes", throttled=False)
    join_current(job, events, changes, ["driver_id"], "driver_row", publish_batch)
    return topic


def create_driver_poller(folder: Location) -> Poller:
    """Create a poller that copies the relational driver table to a topic, keyed by driver ID."""

    def build_records(df: DataFrame) -> DataFrame:
        return to_records(
            df,
            ["last_update"],
            topic="'dispatching_driver'",
            key="driver_id",
            value=struct(*DRIVER_DETAIL_FIELDS, "birthdate", "last_update"),
        )

    return Poller(folder, "last_update", build_records)


def driver_current_table(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain the current driver table by applying its changelog, including deletes."""
    with Job(spark, data, workspace, "driver_current_table") as job:
        changes = job.stream("driver_changes").drop("record_ts")
        table = job.maintain(
            changes, "drivers", lambda df: get_latest_rows(df, ["driver_id"])
        )
    return project(
        table.read().filter("driver_row IS NOT NULL"),
        "driver_id",
        *_DRIVER_ROW_COLUMNS,
        birthdate=from_epoch("driver_row.birthdate", "days"),
        last_update="driver_row.last_update",
    )


def problematic_driving_with_driver(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish unsafe events enriched with the driver's current name and availability."""
    with Job(spark, data, workspace, "problematic_driving_with_driver") as job:
        unsafe = unsafe_events(job.stream("vehicle_tracking"))
        events = unsafe.selectExpr(*LOG_POSITION, "driver_id", *EVENT_FIELDS)
        topic = publish_with_driver(
            job, events, lambda df: enriched_records(df, LOG_POSITION)
        )
    return topic.read().selectExpr(*LOG_POSITION, "msg_value.*")


def driver_as_of_stream(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    lag: timedelta = timedelta(0),
) -> DataFrame:
    """Publish each unsafe event with the driver's details as of the event's arrival time.

    ``lag`` is how far the changelog may trail the events; the latest events are buffered that long.
    """
    origin = [*LOG_POSITION, "record_ts"]
    with Job(spark, data, workspace, "driver_as_of_stream") as job:
        topic = AppendTable(job.folder / "topics")

        def publish_batch(enriched: DataFrame, batch_id: int) -> None:
            topic.append(enriched_records(enriched, origin), batch_id)

        unsafe = unsafe_events(job.stream("vehicle_tracking"))
        events = unsafe.selectExpr(*origin, "driver_id", *EVENT_FIELDS)
        changes = job.stream("driver_changes", throttled=False)
        join_changelog(
            job, events, changes, ["driver_id"], "driver_row", publish_batch, lag
        )
    return topic.read().selectExpr(*origin, "msg_value.*")


def driver_safety_scorecard(spark: SparkSession, data: Tables) -> DataFrame:
    """Return per-driver event counts (total, unsafe, unsafe while unavailable) and top violation."""
    tracking = read_table(spark, data, "vehicle_tracking").filter(
        "driver_id IS NOT NULL"
    )
    versions = extend(
        read_table(spark, data, "driver_changes"),
        # Device timestamps have millisecond precision, so round the change time up to match.
        valid_from_ms="unix_millis(record_ts + INTERVAL 999 MICROSECONDS)",
        unavailable="driver_row.available = 'N'",
    )
    with_availability = enrich_as_of(
        unsafe_events(tracking).selectExpr("driver_id", "event_ms", "log_offset"),
        versions,
        ["driver_id"],
        event_time="event_ms",
        version_time="valid_from_ms",
        version_order=["unix_micros(record_ts) AS record_us", *LOG_ORDER],
        value="unavailable",
    )
    counts_by_type = summarize(tracking, "driver_id", "event_type", n="count(*)")
    off_duty_events = with_availability.filter("unavailable")
    partial_counts = union_all(
        extend(counts_by_type, n_off_duty="0"),
        project(off_duty_events, "driver_id", event_type="NULL", n="0", n_off_duty="1"),
    )
    return summarize(
        partial_counts,
        "driver_id",
        n_events="sum(n)",
        n_unsafe=f"sum(if({IS_UNSAFE}, n, 0))",
        n_unsafe_unavailable="sum(n_off_duty)",
        top_event_type=f"min_by(event_type, struct(-n, event_type)) FILTER (WHERE {IS_UNSAFE})",
    )


def driver_names_cleaned(spark: SparkSession, data: Tables) -> DataFrame:
    """Remove whitespace from every version of each driver's name with a registered SQL function."""
    register_functions(spark, "delete_whitespace")
    return spark.sql(
        """
        SELECT partition_no, log_offset, driver_id,
               delete_whitespace(driver_row.first_name) AS first_name_clean,
               delete_whitespace(driver_row.last_name) AS last_name_clean,
               lower(delete_whitespace(driver_row.first_name)) AS first_name_lower,
               upper(delete_whitespace(driver_row.last_name)) AS last_name_upper
        FROM {changes}
        WHERE driver_row IS NOT NULL
        """,
        changes=read_table(spark, data, "driver_changes"),
    )
