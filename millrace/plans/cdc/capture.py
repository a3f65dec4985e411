"""Log-based CDC for the person and address tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import is_in, literal, struct
from millrace.functions.times import from_epoch
from millrace.operators import cdc
from millrace.operators.changelog import LOG_ORDER
from millrace.operators.decoding import ACCEPTED, Field
from millrace.operators.joins import enrich, prepare_lookup_table
from millrace.operators.projection import extend, project, summarize
from millrace.operators.routing import route_by_regex
from millrace.sinks.tables import KeyedTable
from millrace.sinks.topics import LOG_POSITION, to_records
from millrace.sources.tables import Tables, read_raw_table
from millrace.streaming.job import Job, Workspace

PERSON_TOPIC = "customer.cdc_demo.person"
ADDRESS_TOPIC = "customer.cdc_demo.address"

PERSON_STRING_COLUMNS = ("title", "first_name", "last_name", "email")
ADDRESS_STRING_COLUMNS = ("street", "zip_code", "city")

_ID = Field("id", "bigint")
_MODIFIED = Field("modifieddate", "bigint")
ROW_FIELDS_BY_TOPIC = {
    PERSON_TOPIC: (_ID, *map(Field, PERSON_STRING_COLUMNS), _MODIFIED),
    ADDRESS_TOPIC: (
        _ID,
        Field("person_id", "bigint"),
        *map(Field, ADDRESS_STRING_COLUMNS),
        _MODIFIED,
    ),
}
ALL_ROW_FIELDS = tuple(
    dict.fromkeys(field for fields in ROW_FIELDS_BY_TOPIC.values() for field in fields)
)

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def parse_topic(records: DataFrame, topic: str) -> DataFrame:
    """Parse the CDC envelopes of one source table, including rejected records."""
    return cdc.parse_change_events(
        records.filter(f"topic = {literal(topic)}"), ROW_FIELDS_BY_TOPIC[topic]
    )


def change_events(records: DataFrame, topic: str) -> DataFrame:
    """Return the valid change events of one source table."""
    return parse_topic(records, topic).filter(ACCEPTED)


def cdc_parse_events(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Store envelopes from all topics as typed change events, quarantining malformed ones."""
    metadata_cols = ("source_table", "op", "row_id", "lsn", "tx_id", "is_snapshot")
    with Job(spark, data, workspace, "cdc_parse_events") as job:
        records = to_records(
            cdc.parse_change_events(job.raw_stream("cdc_events"), ALL_ROW_FIELDS),
            ["topic AS source_topic", *LOG_POSITION],
            topic="'change_events'",
            key="row_id",
            value=struct(
                *metadata_cols, "committed_ms", "captured_ms", "before", "after"
            ),
            raw="envelope",
        )
        topics = job.publish(records)
    return project(
        topics.published().selectExpr(
            "source_topic AS topic", *LOG_POSITION, "msg_value.*"
        ),
        "topic",
        *LOG_POSITION,
        *metadata_cols,
        has_before="before IS NOT NULL",
        committed_at=from_epoch("committed_ms", "millis"),
        captured_at=from_epoch("captured_ms", "millis"),
        modified_at=from_epoch("after.modifieddate", "micros"),
    )


def cdc_route_topics(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    pattern: str = "customer.cdc_demo.(.*)",
    replacement: str = "priv.$1.cdc.v2",
) -> DataFrame:
    """Publish every record unchanged, rewriting its topic name with a regular expression."""
    with Job(spark, data, workspace, "cdc_route_topics") as job:
        records = to_records(
            route_by_regex(job.stream("cdc_events"), pattern, replacement),
            ["topic AS source_topic", *LOG_POSITION],
            topic="out_topic",
            key="msg_key",
            value="envelope",
        )
        topics = job.publish(records)
    return topics.read().selectExpr(
        "source_topic AS topic",
        *LOG_POSITION,
        "topic AS out_topic",
        "msg_key",
        "msg_value AS envelope",
    )


def cdc_unwrap_addresses(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish address after images as flat rows, for consumers that cannot parse CDC envelopes."""
    with Job(spark, data, workspace, "cdc_unwrap_addresses") as job:
        events = change_events(job.raw_stream("cdc_events"), ADDRESS_TOPIC)
        addresses = extend(
            cdc.unwrap(events, *LOG_POSITION),
            modified_at=from_epoch("modifieddate", "micros"),
        )
        records = to_records(
            addresses,
            LOG_POSITION,
            topic="'address'",
            key="string(id)",
            value=struct("id", "person_id", *ADDRESS_STRING_COLUMNS, "modified_at"),
        )
        topics = job.publish(records)
    return (
        topics.published()
        .selectExpr(*LOG_POSITION, "msg_key", "msg_value.*")
        .drop("id")
    )


def cdc_person_replica(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a replica of the person table from its snapshot, inserts, updates and deletes."""
    change_cols = ("row_id", *cdc.CHANGE_ORDER, "op", "after")
    with Job(spark, data, workspace, "cdc_person_replica") as job:
        replica = KeyedTable(job.folder / "replica", cdc.last_changes)
        events = parse_topic(job.raw_stream("cdc_events"), PERSON_TOPIC)
        changes = events.selectExpr(*change_cols, "rejection", "envelope")
        job.each_accepted_batch(changes, replica.upsert, raw="envelope")
    return project(
        cdc.unwrap(replica.read()),
        "id AS person_id",
        *PERSON_STRING_COLUMNS,
        modified_at=from_epoch("modifieddate", "micros"),
    )


def cdc_person_address_view(spark: SparkSession, data: Tables) -> DataFrame:
    """Join current persons to current addresses, with null address columns where unmatched."""
    records = read_raw_table(spark, data, "cdc_events")
    person_cols = ("first_name", "last_name", "email")
    persons = cdc.apply_changes(change_events(records, PERSON_TOPIC))
    persons = prepare_lookup_table(persons.selectExpr("id AS person_id", *person_cols))
    addresses = cdc.apply_changes(change_events(records, ADDRESS_TOPIC))
    addresses = prepare_lookup_table(
        addresses.selectExpr("person_id", "id AS address_id", *ADDRESS_STRING_COLUMNS)
    )
    view = enrich(addresses, persons, ["person_id"], "right")
    return view.selectExpr(
        "person_id", "address_id", *person_cols, *ADDRESS_STRING_COLUMNS
    )


def cdc_changed_columns(spark: SparkSession, data: Tables) -> DataFrame:
    """Return old and new values of changed columns for person updates with a before image."""
    events = change_events(read_raw_table(spark, data, "cdc_events"), PERSON_TOPIC)
    updates = events.filter("op = 'u' AND before IS NOT NULL")
    deduplicated = cdc.deduplicate_events(
        updates.selectExpr("row_id", "lsn", *LOG_ORDER, "before", "after")
    )
    return cdc.changed_columns(
        deduplicated, PERSON_STRING_COLUMNS, "row_id AS person_id", "lsn"
    )


def cdc_capture_delay_percentiles(spark: SparkSession, data: Tables) -> DataFrame:
    """Compute approximate percentiles of commit-to-capture latency per topic and day."""
    events = cdc.parse_change_events(read_raw_table(spark, data, "cdc_events"), [_ID])
    has_timestamps = "committed_ms IS NOT NULL AND captured_ms IS NOT NULL"
    delays = project(
        events.filter(f"{is_in('op', ['c', 'u', 'd'])} AND {has_timestamps}"),
        "topic",
        commit_day=f"date({from_epoch('committed_ms', 'millis')})",
        delay_ms="try_subtract(captured_ms, committed_ms)",
    )
    daily_stats = summarize(
        delays,
        "topic",
        "commit_day",
        n_events="count(*)",
        p=f"percentile_approx(delay_ms, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})",
        max_ms="max(delay_ms)",
    )
    percentiles = {"p50_ms": "p[0]", "p95_ms": "p[1]", "p99_ms": "p[2]"}
    return project(
        daily_stats, "topic", "commit_day", "n_events", **percentiles, max_ms="max_ms"
    )
