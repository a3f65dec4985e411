"""Kafka source using the library's column names. Reading requires Spark's Kafka connector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.projection import project


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the ``topic_records`` schema."""
    return project(
        records,
        log_offset="`offset`",
        partition_no="`partition`",
        record_ts="`timestamp`",
        topic="topic",
        msg_key="key",
        msg_value="value",
        headers="headers",
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    *,
    start: str = "earliest",
    streaming: bool = True,
) -> DataFrame:
    """Subscribe to ``topics`` from ``start``: ``earliest``, ``latest`` or offsets given as JSON."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": start,
        "includeHeaders": "true",
    }
    reader = spark.readStream if streaming else spark.read
    return from_kafka_records(reader.format("kafka").options(**options).load())
