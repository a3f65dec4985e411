"""Jobs for legacy trucks, which publish their positions directly to topics as CSV or flat JSON."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json import to_json_string
from millrace.functions.records import partition_for
from millrace.functions.sql import case_when, struct
from millrace.functions.text import decode_utf8
from millrace.operators.decoding import (
    ACCEPTED,
    REJECTED,
    Field,
    decode_delimited,
    decode_json,
    decode_trusted_json,
    encode_delimited,
)
from millrace.operators.process import Handler, process_records
from millrace.operators.projection import extend
from millrace.operators.windows import merge_counts
from millrace.plans.fleet.counts import COUNT_KEY, count_unsafe_events
from millrace.plans.fleet.model import IS_UNSAFE, SAFE_EVENT_TYPE
from millrace.sinks.tables import AppendTable, KeyedTable
from millrace.sinks.topics import IS_PUBLISHED, LOG_POSITION, to_records
from millrace.sources.tables import Tables
from millrace.streaming.job import Job, Workspace

CSV_POSITION_FIELDS = (
    Field("ts", "string", "TS"),
    Field("truck_id", "string", "TRUCKID"),
    Field("driver_id", "bigint", "DRIVERID", checked=True),
    Field("route_id", "bigint", "ROUTEID", checked=True),
    Field("event_type", "string", "EVENTTYPE"),
    Field("latitude", "double", "LATITUDE", checked=True),
    Field("longitude", "double", "LONGITUDE", checked=True),
    Field("correlation_id", "string", "CORRELATIONID"),
)

STRICT_POSITION_FIELDS = tuple(
    Field(f.name, f.type, f.path, required=True) for f in CSV_POSITION_FIELDS[:-1]
)


def _read_csv_positions(job: Job) -> DataFrame:
    records = job.raw_stream("topic_records")
    raw_positions = records.filter("topic = 'truck_position' AND msg_value IS NOT NULL")
    return decode_delimited(
        raw_positions, decode_utf8("msg_value"), CSV_POSITION_FIELDS
    )


def _to_json(fields: tuple[Field, ...], prefix: str = "") -> str:
    return to_json_string(
        struct(**{field.source: prefix + field.name for field in fields})
    )


def legacy_positions_to_json(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    partitions: int = 8,
) -> DataFrame:
    """Convert the CSV position topic to JSON, keyed and partitioned by truck ID."""
    out_partition = partition_for("truck_id", partitions, keyless="log_offset")
    with Job(spark, data, workspace, "legacy_positions_to_json") as job:
        records = to_records(
            extend(
                _read_csv_positions(job),
                out_partition=f"if({ACCEPTED}, {out_partition}, 0)",
            ),
            [*LOG_POSITION, "out_partition"],
            topic="'truck_position_json'",
            key="truck_id",
            value=_to_json(CSV_POSITION_FIELDS),
            raw="msg_value",
        )
        topics = job.publish(records, subfolders=["out_partition"])
    field_names = (field.name for field in CSV_POSITION_FIELDS)
    messages = decode_trusted_json(topics.published(), "msg_value", CSV_POSITION_FIELDS)
    return messages.selectExpr(
        *LOG_POSITION, "msg_key", "out_partition", *field_names, "msg_value"
    )


def dangerous_driving_20s_counts(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    size: timedelta = timedelta(seconds=20),
) -> DataFrame:
    """Publish unsafe CSV positions as delimited text and count them in tumbling windows."""
    with Job(spark, data, workspace, "dangerous_driving_20s_counts") as job:
        topics = AppendTable(job.folder / "topics", partition_by=["topic"])
        counts_table = KeyedTable(
            job.folder / "counts", lambda rows: merge_counts(rows, COUNT_KEY)
        )

        def publish_and_count(batch: DataFrame, batch_id: int) -> None:
            published = topics.append(batch, batch_id).filter(IS_PUBLISHED)
            counts_table.upsert_merged(
                count_unsafe_events(published, size=size), batch_id
            )

        records = to_records(
            _read_csv_positions(job).filter(f"{IS_UNSAFE} OR {REJECTED}"),
            [*LOG_POSITION, "record_ts", "event_type"],
            topic="'dangerous_driving'",
            key="msg_key",
            value=encode_delimited([field.name for field in CSV_POSITION_FIELDS]),
            raw="msg_value",
        )
        job.each_batch(records, publish_and_count)
    return counts_table.read()


def forward_dangerous(position: dict) -> dict | None:
    """Forward only unsafe positions. The default handler for ``dangerous_driving_validated``."""
    return None if position["event_type"] == SAFE_EVENT_TYPE else position


def dangerous_driving_validated(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    handler: Handler = forward_dangerous,
) -> DataFrame:
    """Validate JSON positions against a strict schema and publish those that ``handler`` returns.

    Returns the outcome of every record. Skipped records retain only their partition and offset.
    """
    field_names = [field.name for field in STRICT_POSITION_FIELDS]
    outcome = case_when(
        [(REJECTED, "'error'"), ("emitted IS NULL", "'skipped'")], "'emitted'"
    )
    with Job(spark, data, workspace, "dangerous_driving_validated") as job:
        raw_positions = job.raw_stream("topic_records").filter(
            "topic = 'truck_position_json'"
        )
        positions = decode_json(
            raw_positions, decode_utf8("msg_value"), STRICT_POSITION_FIELDS
        )
        processed = process_records(positions, field_names, handler)
        records = to_records(
            extend(processed, outcome=outcome),
            [*LOG_POSITION, "outcome"],
            topic="if(emitted IS NULL, 'skipped', 'dangerous_driving')",
            key="emitted.truck_id",
            value=f"if(emitted IS NULL, NULL, {_to_json(STRICT_POSITION_FIELDS, 'emitted.')})",
            raw="msg_value",
        )
        topics = job.publish(records)
    messages = decode_trusted_json(topics.read(), "msg_value", STRICT_POSITION_FIELDS)
    return messages.selectExpr(*LOG_POSITION, "outcome", *field_names)
