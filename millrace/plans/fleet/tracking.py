"""Jobs that serve, filter and archive the typed tracking stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.records import unquote_key
from millrace.functions.sql import literal, struct
from millrace.functions.text import to_hex
from millrace.operators.changelog import (
    LOG_ORDER,
    get_latest_rows,
    get_latest_values,
    lookup,
    merge_latest_values,
)
from millrace.operators.ordered import last_known
from millrace.operators.projection import extend, project, summarize
from millrace.operators.serving import to_hashes
from millrace.plans.fleet.model import (
    ARRIVAL_ORDER,
    REFINED_TOPIC,
    TRACKING_FIELDS,
    TRACKING_FORMAT,
    unsafe_events,
)
from millrace.session import temporary_settings
from millrace.sinks.archives import (
    ARCHIVE_AQE_SETTINGS,
    HOUR_PARTITION_COLUMNS,
    hour_partition_path,
    partition_by_hour,
)
from millrace.sinks.tables import KeyedTable
from millrace.sinks.topics import LOG_POSITION, TopicFolder, to_records
from millrace.sources.files import AVRO
from millrace.sources.tables import Tables, read_table
from millrace.streaming.job import Job, Workspace
from millrace.streaming.live import preview

STATE_FIELDS = ("driver_id", "source_system", "event_type", "latitude", "longitude")

# Maps the field names that key-value store consumers expect to the tracking columns.
HASH_FIELDS = {
    "SOURCE": "source_system",
    "TIMESTAMP": "event_ms",
    "VEHICLEID": "vehicle_id",
    "DRIVERID": "driver_id",
    "ROUTEID": "route_id",
    "EVENTTYPE": "event_type",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "CORRELATIONID": "correlation_id",
}


def maintain_vehicle_states(
    job: Job, tracking: DataFrame, order_by: Sequence[str] = LOG_ORDER
) -> KeyedTable:
    """Maintain the last known value of each ``STATE_FIELDS`` column per vehicle."""
    key_columns = ["vehicle_id"]
    table = KeyedTable(
        job.folder / "vehicle_states",
        lambda df: merge_latest_values(df, key_columns, STATE_FIELDS),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert_merged(
            get_latest_values(batch, key_columns, STATE_FIELDS, order_by), batch_id
        )

    vehicle_events = tracking.filter("vehicle_id IS NOT NULL").selectExpr(
        *key_columns, *STATE_FIELDS, *order_by
    )
    job.each_batch(vehicle_events, upsert_batch, "vehicle_states")
    return table


def vehicle_latest_state(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a table of each vehicle's last known driver, source, event type and position."""
    with Job(spark, data, workspace, "vehicle_latest_state") as job:
        states = maintain_vehicle_states(job, job.stream("vehicle_tracking"))
    return states.read().drop("seen_at")


def vehicle_state_lookup(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    vehicle_id: int = 60,
) -> DataFrame:
    """Refresh the latest-state table and return the row for ``vehicle_id``."""
    return lookup(vehicle_latest_state(spark, data, workspace), vehicle_id=vehicle_id)


def vehicle_state_changelog(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the latest-state table's changelog: the vehicle's state after each record."""
    vehicle_events = read_table(spark, data, "vehicle_tracking").filter(
        "vehicle_id IS NOT NULL"
    )
    states = last_known(
        vehicle_events,
        ["vehicle_id"],
        LOG_ORDER,
        **{name: name for name in STATE_FIELDS},
    )
    return states.selectExpr(*LOG_POSITION, "vehicle_id", *STATE_FIELDS)


def vehicle_history_lookup(
    spark: SparkSession, data: Tables, *, vehicle_id: int = 60
) -> DataFrame:
    """Return all tracking records for ``vehicle_id``."""
    history = lookup(read_table(spark, data, "vehicle_tracking"), vehicle_id=vehicle_id)
    return history.selectExpr(*LOG_POSITION, "record_ts", "row_key", *TRACKING_FIELDS)


def vehicle_kv_hashes(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the latest record per key as a hash of string fields for a key-value store.

    Returns the stored hashes with their fields cast back to the original types.
    """
    with Job(spark, data, workspace, "vehicle_kv_hashes") as job:
        table = KeyedTable(
            job.folder / "hashes", lambda df: get_latest_rows(df, ["hash_key"])
        )

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            latest = get_latest_rows(batch, ["row_key"])
            hashes = to_hashes(latest, REFINED_TOPIC, "row_key", HASH_FIELDS)
            table.upsert_merged(
                hashes.selectExpr("hash_key", "fields", *LOG_ORDER), batch_id
            )

        keyed = (
            job.stream("vehicle_tracking")
            .filter("row_key IS NOT NULL")
            .drop("record_ts")
        )
        job.each_batch(extend(keyed, row_key=unquote_key("row_key")), upsert_batch)
    dtypes = dict(keyed.dtypes)
    cast_exprs = {
        column: f"CAST(fields['{name}'] AS {dtypes[column]})"
        for name, column in HASH_FIELDS.items()
    }
    return project(table.read(), "hash_key", n_fields="size(fields)", **cast_exprs)


def archive_hourly(
    job: Job, tracking: DataFrame, time_zone: str, records_per_file: int
) -> TopicFolder:
    """Archive tracking records as Avro files, partitioned by the local hour of their event time."""
    partitioned = partition_by_hour(
        tracking, literal(REFINED_TOPIC), "event_ms", time_zone
    )
    with temporary_settings(job.spark, ARCHIVE_AQE_SETTINGS):
        return job.publish(
            partitioned,
            AVRO,
            name="archive",
            subfolders=HOUR_PARTITION_COLUMNS,
            records_per_file=records_per_file,
        )


def tracking_hourly_archive(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    zone: str = "Europe/Zurich",
    records_per_file: int = 2000,
) -> DataFrame:
    """Archive the tracking stream by local hour and return statistics per written partition."""
    with Job(spark, data, workspace, "tracking_hourly_archive") as job:
        archive = archive_hourly(
            job, job.stream("vehicle_tracking"), zone, records_per_file
        )
    hourly_stats = summarize(
        archive.published(),
        *HOUR_PARTITION_COLUMNS,
        n_records="count(*)",
        min_event_ms="min(event_ms)",
        max_event_ms="max(event_ms)",
    )
    return hourly_stats.selectExpr(f"{hour_partition_path()} AS folder", "*").drop(
        *HOUR_PARTITION_COLUMNS
    )


def problematic_driving_stream(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish unsafe driving events to a dedicated Avro topic, preserving their keys."""
    metadata_columns = [*LOG_POSITION, "record_ts"]
    with Job(spark, data, workspace, "problematic_driving_stream") as job:
        records = to_records(
            unsafe_events(job.stream("vehicle_tracking")),
            metadata_columns,
            topic="'problematic_driving'",
            key="row_key",
            value=struct(*TRACKING_FIELDS),
        )
        topics = job.publish(records, AVRO)
    return topics.published().selectExpr(
        *metadata_columns, "msg_key AS row_key", "msg_value.*"
    )


def avro_encode_tracking(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    schema_id: int = 1,
) -> DataFrame:
    """Register the tracking schema and publish the stream as Avro with a schema ID header."""
    with Job(spark, data, workspace, "avro_encode_tracking") as job:
        value_format = replace(TRACKING_FORMAT, schema_id=schema_id)
        value_format.register(job.folder)
        records = to_records(
            job.raw_stream("vehicle_tracking"),
            LOG_POSITION,
            topic="'vehicle_tracking_avro'",
            key="row_key",
            value=value_format.message(),
        )
        topics = job.publish(records)
    return project(
        topics.published(), *LOG_POSITION, "msg_key", value_hex=to_hex("msg_value")
    )


def stream_preview(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    limit: int = 10,
    view: str = "tracking_preview",
) -> DataFrame:
    """Expose the first ``limit`` rows of the tracking stream as SQL view ``view``, then stop."""
    preview_columns = (
        "record_ts",
        "vehicle_id",
        "driver_id",
        "event_type",
        "latitude",
        "longitude",
    )
    with Job(spark, data, workspace, "stream_preview", ordered=True) as job:
        tracking = job.stream("vehicle_tracking").selectExpr(
            *LOG_POSITION, *preview_columns
        )
        return preview(job, tracking, ARRIVAL_ORDER, limit, view)
