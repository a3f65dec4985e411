"""Sensor reading jobs: time-series storage and keying by source file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import matches, decode_utf8
from millrace.functions.times import format_time, from_epoch, parse_timestamp
from millrace.operators import transforms
from millrace.operators.changelog import LOG_ORDER, get_latest_rows
from millrace.operators.decoding import Field, decode_json
from millrace.operators.ordered import running_count
from millrace.operators.projection import extend, project
from millrace.operators.routing import subscribe
from millrace.operators.serving import to_points
from millrace.sinks.tables import KeyedTable
from millrace.sinks.topics import LOG_POSITION, to_records
from millrace.sources.tables import Tables
from millrace.streaming.job import Job, Workspace

DEVICE_FIELDS = (
    Field("ts"),
    Field("uuid", coerce=True),
    Field("level", coerce=True),
    Field("temp", "double"),
)

READING_FIELDS = (
    Field("sensor_id", required=True),
    Field("reading_ms", "bigint", required=True),
    Field("reading_type", required=True),
    Field("reading_value", "decimal(18,4)"),
)

FILE_NAME_KEY_TRANSFORMS = (
    (
        "copy file name",
        transforms.header_to_field("file.name.without.extension", "filename"),
    ),
    ("take its number", transforms.regex_to_field("filename", r"\A([0-9]+)", "key")),
    ("make key", transforms.value_to_key("key")),
    ("unwrap key", transforms.extract_field("msg_key", "key")),
    ("drop helpers", transforms.drop_fields("filename", "key")),
)

_DEVICE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
_DEVICE_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[-+]\d{4}"


def sensor_timeseries_points(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    subscription: str = "iot/device/#",
) -> DataFrame:
    """Upsert device messages as time-series points, keeping the latest message per point."""
    tags = ["uuid", "level"]
    tag_columns = {tag: f"tags['{tag}']" for tag in tags}

    def deduplicate_points(points: DataFrame) -> DataFrame:
        tagged_df = extend(points, **tag_columns)
        return get_latest_rows(
            tagged_df, ["time_ms", *tags, "measurement"], ["message_id"]
        ).drop(*tags)

    event_time = f"if({matches('ts', _DEVICE_TIME_PATTERN)}, {parse_timestamp('ts', _DEVICE_TIME_FORMAT)}, NULL)"
    with Job(spark, data, workspace, "sensor_timeseries_points") as job:
        table = KeyedTable(job.folder / "points", deduplicate_points)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            valid_df = batch_df.filter("time_ms IS NOT NULL AND temp IS NOT NULL")
            latest_df = get_latest_rows(valid_df, ["time_ms", *tags], ["message_id"])
            table.upsert_merged(
                to_points(latest_df, "device", tags, ["temp"]), batch_id
            )

        messages = subscribe(job.raw_stream("device_messages"), subscription)
        decoded_df = decode_json(messages, "payload", DEVICE_FIELDS)
        readings = project(
            decoded_df,
            "message_id",
            *tags,
            "temp",
            time_ms=f"unix_millis({event_time})",
        )
        job.each_batch(readings, upsert_batch)
    return project(
        table.read(), "measurement", "time_ms", **tag_columns, temp="values['temp']"
    )


def sensor_month_buckets(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Store readings partitioned by month, sorted by sensor and then by descending time.

    Readings are upserted on sensor, time and type. Returns each reading with its position in its
    (sensor, month) bucket.
    """
    key_columns = ["sensor_id", "reading_ms", "reading_type"]
    order_columns = ["record_ts", *LOG_ORDER]
    storage_order = ["bucket_id", "sensor_id", F.desc("reading_ms"), "reading_type"]
    with Job(spark, data, workspace, "sensor_month_buckets") as job:
        table = KeyedTable(
            job.folder / "readings",
            lambda df: get_latest_rows(df, key_columns, order_columns),
            partition_by=["bucket_id"],
            layout=lambda df: df.orderBy(*storage_order),
        )
        raw_df = job.raw_stream("topic_records").filter("topic = 'sensor-readings'")
        decoded_df = decode_json(raw_df, decode_utf8("msg_value"), READING_FIELDS)
        columns = [
            *key_columns,
            *order_columns,
            "reading_value",
            "rejection",
            "msg_value",
        ]
        readings = project(
            decoded_df, *columns, bucket_id=format_time("reading_ms", "yyyy-MM")
        )
        job.each_accepted_batch(readings, table.upsert, raw="msg_value")
    bucket_columns = ["sensor_id", "bucket_id"]
    # The bitwise complement sorts times in descending order and, unlike negation, cannot overflow.
    ranked_df = running_count(
        table.read(), bucket_columns, ["~reading_ms", "reading_type"], "bucket_pos"
    )
    return ranked_df.selectExpr(
        *bucket_columns,
        f"{from_epoch('reading_ms', 'millis')} AS reading_time",
        "reading_type",
        "reading_value",
        "bucket_pos",
    )


def header_key_chain(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    steps: Sequence[tuple[str, transforms.Transform]] = FILE_NAME_KEY_TRANSFORMS,
) -> DataFrame:
    """Apply a transform chain to readings; by default, key by the file name's numeric prefix."""
    with Job(spark, data, workspace, "header_key_chain") as job:
        raw_df = job.raw_stream("topic_records").filter("topic = 'sensor-readings'")
        parsed_df = transforms.parse_json_value(
            extend(raw_df, raw="msg_value"), decode_utf8("raw")
        )
        records = to_records(
            transforms.serialize_json_value(transforms.chain(parsed_df, steps)),
            LOG_POSITION,
            topic="'sensor-readings-keyed'",
            key="string(msg_key)",
            value="msg_value",
            raw="raw",
        )
        topics = job.publish(records)
    return project(
        topics.published(),
        *LOG_POSITION,
        "msg_key",
        field_names="array_join(sort_array(array_distinct(json_object_keys(msg_value))), ',')",
        msg_value="msg_value",
    )
