"""File-backed topics, stored as directories of records.

A record has ``topic``, ``msg_key`` and ``msg_value``, plus lineage columns that identify its
source. Rejected records have a null topic and go to a dead-letter directory in the same write, so
a job reads its input once and commits accepted and rejected records together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from millrace.functions.json import to_json_string
from millrace.functions.sql import case_when, identifier, literal, struct
from millrace.functions.text import matches, to_base64
from millrace.operators.decoding import ACCEPTED
from millrace.operators.projection import extend, project
from millrace.sources.tables import create_file_stream_reader
from millrace.storage import Location

NO_TOPIC = "string(NULL)"
IS_PUBLISHED = "topic IS NOT NULL"

TOPIC_FOLDER = "topic_folder"
_REJECTED_FOLDER = "'rejected'"

LOG_POSITION = ("partition_no", "log_offset")

# Printable ASCII that fits the 255-byte directory name limit even if Spark escapes every character.
_STORABLE_TOPIC_PATTERN = "[ -~]{1,83}"


def to_records(
    df: DataFrame,
    origin: Sequence[str],
    *,
    topic: str,
    value: str,
    key: str = "string(NULL)",
    raw: str | None = None,
) -> DataFrame:
    """Convert rows to topic records; ``topic``, ``key`` and ``value`` are SQL expressions.

    If ``raw`` names the original payload column, rows with a ``rejection`` get a null topic, and
    their payload is added to the rejection: text as ``raw_text``, bytes as ``record_b64``.
    """
    if raw is None:
        return project(df, *origin, topic=topic, msg_key=key, msg_value=value)
    is_text = dict(df.dtypes)[raw] == "string"
    payload = {"raw_text": raw} if is_text else {"record_b64": to_base64(raw)}
    rejection_struct = struct("rejection.*", **payload)
    return project(
        df,
        *origin,
        topic=f"if({ACCEPTED}, {topic}, {NO_TOPIC})",
        msg_key=f"if({ACCEPTED}, {key}, NULL)",
        msg_value=f"if({ACCEPTED}, {value}, NULL)",
        rejection=f"if({ACCEPTED}, NULL, {rejection_struct})",
    )


def with_topic_folder(records_df: DataFrame) -> DataFrame:
    """Add the ``TOPIC_FOLDER`` partition column, leaving ``topic`` unchanged.

    The partition value is the topic name if it is safe as a directory name, else its SHA-256 hash.
    """
    is_safe_name = f"{matches('topic', _STORABLE_TOPIC_PATTERN)} AND lower(topic) != {_REJECTED_FOLDER}"
    branches = [(f"NOT {IS_PUBLISHED}", _REJECTED_FOLDER), (is_safe_name, "topic")]
    return extend(records_df, **{TOPIC_FOLDER: case_when(branches, "sha2(topic, 256)")})


@dataclass(frozen=True)
class TopicFolder:
    """A stream's output topics, one per subdirectory. Readers see only committed batches."""

    folder: Location
    schema: StructType
    file_format: str = "parquet"

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> TopicFolder:
        """Open another job's topics. Schema inference requires at least one published record."""
        return cls(
            Location(spark, path),
            spark.read.load(path, file_format).schema,
            file_format,
        )

    def read(self) -> DataFrame:
        """Return all records, including rejected ones."""
        return self._load(self.folder.spark.read).drop(TOPIC_FOLDER)

    def published(self) -> DataFrame:
        return self._choose(self.folder.spark.read, rejected=False)

    def rejected(self) -> DataFrame:
        return self._choose(self.folder.spark.read, rejected=True)

    def follow(self) -> DataFrame:
        """Return the published records as a stream for a downstream stage."""
        return self._choose(
            create_file_stream_reader(self.folder.spark), rejected=False
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.load(self.folder.path, self.file_format, self.schema)

    def _choose(
        self, reader: DataFrameReader | DataStreamReader, rejected: bool
    ) -> DataFrame:
        # Filter on the partition column, when present, to enable partition pruning.
        partition_filter = f"string({TOPIC_FOLDER}) <=> {_REJECTED_FOLDER}"
        is_rejected = (
            partition_filter
            if TOPIC_FOLDER in self.schema.names
            else f"NOT {IS_PUBLISHED}"
        )
        return (
            self._load(reader)
            .filter(f"({is_rejected}) = {rejected}")
            .drop(TOPIC_FOLDER)
        )


def to_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert to the Kafka sink schema, with complex types as JSON and lineage as headers."""
    dtypes = dict(records_df.dtypes)

    def to_binary(column: str) -> str:
        name = identifier(column)
        if dtypes[column] == "binary":
            return name
        return (
            f"binary({to_json_string(name)})"
            if "<" in dtypes[column]
            else f"binary(string({name}))"
        )

    header_columns = (
        column for column in dtypes if column not in ("topic", "msg_key", "msg_value")
    )
    headers = ", ".join(
        struct(key=literal(column), value=to_binary(column))
        for column in header_columns
    )
    return project(
        records_df,
        "topic",
        key=to_binary("msg_key"),
        value=to_binary("msg_value"),
        headers=f"CAST(array({headers}) AS array<struct<key: string, value: binary>>)",
    )


def kafka_writer(records_df: DataFrame, bootstrap_servers: str) -> DataStreamWriter:
    """Build a writer with at-least-once delivery. Starting it requires Spark's Kafka package."""
    writer = to_kafka_records(records_df).writeStream.format("kafka")
    return writer.option("kafka.bootstrap.servers", bootstrap_servers)
