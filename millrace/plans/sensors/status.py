"""Sensor status validation: publish valid messages and route the rest to a queryable error log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import base64_to_text, matches, try_decode_utf8
from millrace.functions.times import DATE_TIME, parse_timestamp
from millrace.operators.decoding import Field, decode_json, reject_where
from millrace.operators.projection import extend, project
from millrace.sinks.topics import LOG_POSITION, TopicFolder, to_records
from millrace.sources.tables import Tables
from millrace.streaming.job import Job, Workspace

STATUS_FIELDS = (
    Field("sensor_id", "string", "id", coerce=True),
    Field("time_text", "string", "timestamp"),
    Field("enabled", "boolean", checked=True),
)

_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def _validate(
    spark: SparkSession, data: Tables, workspace: Workspace | None
) -> TopicFolder:
    event_time = f"if({matches('time_text', _TIME_PATTERN)}, {parse_timestamp('time_text')}, NULL)"
    with Job(spark, data, workspace, "sensor_status_validate") as job:
        raw_df = job.raw_stream("topic_records")
        messages = raw_df.filter("topic = 'SENSORS_RAW' AND msg_value IS NOT NULL")
        payload_text = try_decode_utf8("msg_value")
        decoded_df = decode_json(
            messages, payload_text, STATUS_FIELDS, ignore_case=True
        )
        validated_df = reject_where(
            extend(decoded_df, event_time=event_time),
            "event_time IS NULL",
            "bad_timestamp",
            f"timestamp is not a time written as {DATE_TIME}",
        )
        records = to_records(
            validated_df,
            ["topic AS source_topic", *LOG_POSITION],
            topic="'SENSORS'",
            key="sensor_id",
            value="struct(sensor_id, event_time, enabled)",
            raw="msg_value",
        )
        return job.publish(records)


def sensor_status_validate(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish valid status messages keyed by sensor ID, with their parsed event time."""
    return (
        _validate(spark, data, workspace)
        .published()
        .selectExpr(*LOG_POSITION, "msg_value.*")
    )


def sensor_error_log(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Validate any new messages and return all rejected records with their decoded payloads."""
    return project(
        _validate(spark, data, workspace).rejected(),
        *LOG_POSITION,
        topic="source_topic",
        reason="rejection.reason",
        record_b64="rejection.record_b64",
        payload_text=base64_to_text("rejection.record_b64"),
        error_message="rejection.detail",
    )
