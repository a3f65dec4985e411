"""Ingestion of the raw position feeds: system A's JSON messages and system B's CSV log files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json import to_json_string
from millrace.functions.sql import literal, struct
from millrace.functions.text import parse_as, piece
from millrace.functions.times import from_epoch
from millrace.operators.decoding import (
    Field,
    decode_delimited,
    decode_json,
    decode_trusted_json,
)
from millrace.operators.projection import extend, project, union_all
from millrace.operators.routing import subscribe
from millrace.operators.transforms import key_by_json_field, key_by_regex
from millrace.plans.fleet.model import REFINED_TOPIC, TRACKING_FIELDS, unsafe_events
from millrace.sinks.topics import IS_PUBLISHED, NO_TOPIC, to_records
from millrace.sources.files import AVRO
from millrace.sources.landing import extract_file_lines, select_files
from millrace.sources.tables import Tables, repartition_for_parallelism
from millrace.streaming.job import Job, Workspace

POSITION_TOPICS = "truck/+/position"
LOG_FILES = "logs/*.dat"

SYSTEM_A_FIELDS = (
    Field("event_ms", "bigint", "timestamp", coerce=True, checked=True),
    Field("vehicle_id", "bigint", "truckId", coerce=True, checked=True),
    Field("driver_id", "bigint", "driverId", coerce=True, checked=True),
    Field("route_id", "bigint", "routeId", coerce=True, checked=True),
    Field("event_type", "string", "eventType", coerce=True),
    Field("latitude", "double", coerce=True, checked=True),
    Field("longitude", "double", coerce=True, checked=True),
    Field("correlation_id", "string", "correlationId", coerce=True),
)

SYSTEM_B_FIELDS = (
    Field("system"),
    Field("event_ms", "bigint"),
    Field("vehicle_id", "bigint"),
    Field("driver_id", "bigint", checked=True),
    Field("route_id", "bigint", checked=True),
    Field("event_type"),
    Field("lat_long"),
    Field("correlation_id"),
)


def _read_log_lines(job: Job) -> DataFrame:
    files = select_files(job.raw_stream("landed_files"), LOG_FILES)
    # Files are distributed for splitting. Repartition the lines too, as a large file causes skew.
    return repartition_for_parallelism(
        extract_file_lines(files, "modified_at"), job.data, "landed_files"
    )


def _topic_if_matched(topic: str) -> str:
    return f"if(outcome = 'matched', {literal(topic)}, {NO_TOPIC})"


def mqtt_position_bridge(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    subscription: str = POSITION_TOPICS,
) -> DataFrame:
    """Route positions from per-device topics to one topic, keyed by the payload's truck ID.

    Returns every subscribed message with its outcome; only matched messages are published.
    """
    with Job(spark, data, workspace, "mqtt_position_bridge") as job:
        messages = subscribe(job.raw_stream("device_messages"), subscription)
        records = to_records(
            key_by_json_field(messages, "payload", "truckId"),
            ["message_id", "outcome"],
            topic=_topic_if_matched("vehicle_tracking_sysA"),
            key="msg_key",
            value="payload",
        )
        topics = job.publish(records)
    return project(
        topics.read(),
        "message_id",
        "outcome",
        out_topic=f"if({IS_PUBLISHED}, topic, NULL)",
        msg_key="msg_key",
        payload="msg_value",
    )


def truck_log_ingest(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish each line of the rotated truck logs, keyed by vehicle ID (the third field).

    Returns every line with its outcome; only matched lines are published.
    """
    with Job(spark, data, workspace, "truck_log_ingest") as job:
        records = to_records(
            key_by_regex(_read_log_lines(job), "line", r"\A(?:[^,]*+,){2}([^,]*+),"),
            ["file_path", "line_no", "outcome"],
            topic=_topic_if_matched("vehicle_tracking_sysB"),
            key="msg_key",
            value="line",
        )
        topics = job.publish(records)
    return topics.read().drop("topic")


def build_refined_records(job: Job) -> DataFrame:
    """Decode and union both feeds into one stream of tracking records keyed by vehicle ID.

    Invalid records are rejected with a reason. ``feed``, ``arrived_at``, ``origin`` and
    ``position`` hold each record's lineage.
    """
    messages = subscribe(job.raw_stream("device_messages"), POSITION_TOPICS)
    feed_a = extend(
        decode_json(messages, "payload", SYSTEM_A_FIELDS, ignore_case=True),
        source_system="'Tracking_SysA'",
        arrived_at="received_at",
        origin="topic",
        position="message_id",
    )
    feed_b = extend(
        decode_delimited(_read_log_lines(job), "line", SYSTEM_B_FIELDS),
        source_system="'Tracking_SysB'",
        latitude=parse_as(piece("lat_long", ":", 1), "double"),
        longitude=parse_as(piece("lat_long", ":", 2), "double"),
        arrived_at="modified_at",
        origin="file_path",
        position="bigint(line_no)",
    )

    def build_records(feed: DataFrame, raw_column: str) -> DataFrame:
        return to_records(
            feed,
            ["source_system AS feed", "arrived_at", "origin", "position"],
            topic=literal(REFINED_TOPIC),
            key="string(vehicle_id)",
            value=struct(*TRACKING_FIELDS),
            raw=raw_column,
        )

    return union_all(build_records(feed_a, "payload"), build_records(feed_b, "line"))


def tracking_refine(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Decode both feeds, conform them to one schema and publish them as one Avro topic."""
    with Job(spark, data, workspace, "tracking_refine") as job:
        topics = job.publish(build_refined_records(job), AVRO)
    return topics.published().selectExpr("msg_value.*")


def problematic_driving_json(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish unsafe events from system A's raw feed as JSON with an added event time.

    Unlike ``tracking_refine``, this requires field names and JSON types to match exactly.
    Mismatched fields become null.
    """
    fields = [
        replace(f, coerce=f.name == "correlation_id", checked=False)
        for f in SYSTEM_A_FIELDS
    ]
    with Job(spark, data, workspace, "problematic_driving_json") as job:
        messages = subscribe(job.raw_stream("device_messages"), POSITION_TOPICS)
        message = struct(
            **{field.source: field.name for field in fields},
            eventTime=from_epoch("event_ms", "millis"),
        )
        records = to_records(
            unsafe_events(decode_json(messages, "payload", fields)),
            ["message_id"],
            topic="'problematic_driving_json'",
            value=to_json_string(message),
        )
        topics = job.publish(records)
    return project(
        decode_trusted_json(topics.published(), "msg_value", fields),
        "message_id",
        "event_ms",
        f"{from_epoch('event_ms', 'millis')} AS event_time",
        "vehicle_id AS truck_id",
        "driver_id",
        "route_id",
        "event_type",
        "latitude",
        "longitude",
        "correlation_id",
        "msg_value",
    )
