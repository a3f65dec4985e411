"""Jobs that read topics as tables by decoding their JSON and Avro payloads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.records import long_key
from millrace.functions.sql import identifier
from millrace.functions.text import decode_utf8
from millrace.operators.avro import decode_avro
from millrace.operators.decoding import (
    DOCUMENT,
    REJECTED,
    Field,
    decode_json,
    parse_json,
)
from millrace.operators.logs import filter_log
from millrace.operators.projection import project, summarize
from millrace.sinks.topics import LOG_POSITION, NO_TOPIC, to_records
from millrace.sources.tables import Tables, read_raw_table
from millrace.streaming.job import Job, Workspace

ACCOUNT_MAPPING = (
    Field("customer_key", "bigint", "customerKey", coerce=True),
    Field("account_name", "string", "name"),
    Field("nation_key", "bigint", "nationKey", coerce=True),
    Field("account_balance", "double", "accountBalance", coerce=True),
    Field("market_segment", "string", "marketSegment"),
)

# Avro fields of Person. Schema 1 has the first three, and each later version adds one field.
_PERSON_FIELDS = (
    {"name": "id", "type": "string"},
    {"name": "firstName", "type": "string"},
    {"name": "lastName", "type": "string"},
    {"name": "email", "type": ["null", "string"]},
    {"name": "birthYear", "type": ["null", "int"]},
)
PERSON_SCHEMAS = {
    schema_id: {
        "type": "record",
        "name": "Person",
        "fields": _PERSON_FIELDS[: schema_id + 2],
    }
    for schema_id in (1, 2, 3)
}
_PERSON_DDL = (
    "id string, firstName string, lastName string, email string, birthYear int"
)


def topic_as_table(
    spark: SparkSession,
    data: Tables,
    *,
    topic: str = "accounts",
    mapping: Sequence[Field] = ACCOUNT_MAPPING,
    key_column: str = "account_key",
) -> DataFrame:
    """Register a temporary view named after a JSON topic, with typed columns and corruption flags."""
    records = filter_log(read_raw_table(spark, data, "topic_records"), [topic])
    typed_df = project(
        decode_json(records, decode_utf8("msg_value"), mapping),
        *LOG_POSITION,
        **{key_column: long_key("msg_key")},
        key_corrupt="coalesce(octet_length(msg_key) != 8, false)",
        key_length="coalesce(bigint(octet_length(msg_key)), 0)",
        message_corrupt=f"msg_value IS NOT NULL AND {REJECTED}",
        message_length="coalesce(bigint(octet_length(msg_value)), 0)",
        **{field.name: identifier(field.name) for field in mapping},
    )
    typed_df.createOrReplaceTempView(identifier(topic))
    return spark.table(identifier(topic))


def topic_balance_sum(
    spark: SparkSession,
    data: Tables,
    *,
    topic: str = "accounts",
    path: str = "accountBalance",
) -> DataFrame:
    """Sum one JSON field over all records of a topic, without a declared schema."""
    records = filter_log(read_raw_table(spark, data, "topic_records"), [topic])
    parsed_df = parse_json(records, decode_utf8("msg_value"))
    balances = project(parsed_df, balance=DOCUMENT.typed(path, "double", coerce=True))
    return summarize(
        balances,
        n_messages="count(*)",
        n_balances="count(balance)",
        total_balance="sum(balance)",
    )


def avro_decode_versions(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    schemas: Mapping[int, dict] = PERSON_SCHEMAS,
) -> DataFrame:
    """Decode person records from multiple Avro schema versions and publish one typed stream.

    Returns every record with its decode status. Undecodable records are stored with their raw
    bytes.
    """
    is_readable = "status IN ('ok', 'tombstone')"
    with Job(spark, data, workspace, "avro_decode_versions") as job:
        raw_df = filter_log(job.raw_stream("topic_records"), ["person-avro"])
        records = to_records(
            decode_avro(raw_df, "msg_value", schemas, _PERSON_DDL),
            [
                *LOG_POSITION,
                "status",
                "schema_id",
                f"if({is_readable}, NULL, msg_value) AS raw",
            ],
            topic=f"if({is_readable}, 'person', {NO_TOPIC})",
            key="msg_key",
            value="record",
        )
        topics = job.publish(records)
    return project(
        topics.read(),
        *LOG_POSITION,
        "status",
        "schema_id",
        person_id="msg_value.id",
        first_name="msg_value.firstName",
        last_name="msg_value.lastName",
        email="msg_value.email",
        birth_year="msg_value.birthYear",
    )
