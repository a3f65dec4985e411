"""Transactional outbox jobs that write business events and relay them to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import case_when, is_in, literal
from millrace.functions.text import deterministic_uuid
from millrace.functions.times import from_epoch
from millrace.operators import cdc
from millrace.operators.decoding import ACCEPTED
from millrace.operators.projection import project
from millrace.operators.routing import route_by_template
from millrace.plans.cdc.capture import ADDRESS_TOPIC, PERSON_TOPIC, ROW_FIELDS_BY_TOPIC
from millrace.sinks.tables import DeduplicatedTable
from millrace.sinks.topics import (
    IS_PUBLISHED,
    TOPIC_FOLDER,
    to_records,
    with_topic_folder,
)
from millrace.sources.tables import Tables, read_raw_table
from millrace.streaming.job import Job, Workspace

# Maps each business event type to the CDC topic and operation that trigger it.
EVENT_TRIGGERS = {
    "CustomerCreated": (PERSON_TOPIC, "c"),
    "CustomerMoved": (ADDRESS_TOPIC, "u"),
}


def outbox_route(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    template: str = "priv.{}.event.v1",
) -> DataFrame:
    """Publish each outbox event once, routed by event type and keyed by aggregate ID."""
    with Job(spark, data, workspace, "outbox_route") as job:
        topics = DeduplicatedTable(
            job.folder / "topics", ["event_id"], [TOPIC_FOLDER], "event_ts"
        )

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            records = to_records(
                route_by_template(batch.distinct(), "event_type", template),
                ["event_id", "created_at AS event_ts"],
                topic="out_topic",
                key="aggregate_id",
                value="payload_json",
                raw="payload_json",
            )
            topics.append(with_topic_folder(records), batch_id)

        job.each_batch(job.stream("outbox_events"), publish_batch)
    published = (
        topics.read().filter(IS_PUBLISHED).withColumnRenamed("topic", "out_topic")
    )
    return published.selectExpr(
        "event_id", "out_topic", "msg_key", "msg_value", "event_ts"
    )


def outbox_from_changes(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Append an event to the outbox table for each customer insert and address update.

    Event IDs are derived deterministically from the source change, so reruns are idempotent.
    """
    job = Job(spark, data, workspace, "outbox_from_changes")
    records = read_raw_table(spark, data, "cdc_events").filter(
        is_in("topic", ROW_FIELDS_BY_TOPIC)
    )
    changes = cdc.parse_change_events(
        records, ROW_FIELDS_BY_TOPIC[ADDRESS_TOPIC]
    ).filter(ACCEPTED)
    event_type = case_when(
        (f"topic = {literal(topic)} AND op = {literal(op)}", literal(name))
        for name, (topic, op) in EVENT_TRIGGERS.items()
    )
    candidates = project(
        changes,
        "topic",
        "row_id",
        *cdc.CHANGE_ORDER,
        event_type=event_type,
        aggregate_id=f"if(topic = {literal(PERSON_TOPIC)}, row_id, after.person_id)",
        created_at=from_epoch("committed_ms", "millis"),
        payload_json="if(event_type IS NULL, NULL, after_json)",
    )
    matched = cdc.deduplicate_events(candidates, ["row_id", "topic"]).filter(
        "event_type IS NOT NULL"
    )
    key_columns = ("event_type", "row_id", "lsn")
    event_id = f"{deterministic_uuid(*key_columns)} AS event_id"
    events = matched.selectExpr(
        *key_columns, event_id, "aggregate_id", "created_at", "payload_json"
    )
    outbox = DeduplicatedTable(job.folder / "outbox", ["event_id"])
    outbox.append(events, outbox.next_batch_id())
    return outbox.read()
