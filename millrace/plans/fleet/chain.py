"""Publish the tracking feeds through a chain of ordered Avro topics, each read by the next job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.text import to_hex
from millrace.operators.ordered import running_count
from millrace.operators.projection import extend, project, union_all
from millrace.plans.fleet.ingest import build_refined_records
from millrace.plans.fleet.model import (
    REFINED_TOPIC,
    TRACKING_FIELDS,
    TRACKING_FORMAT,
    unsafe_events,
)
from millrace.sinks.tables import AppendTable
from millrace.sinks.topics import IS_PUBLISHED, LOG_POSITION
from millrace.sources.tables import Tables
from millrace.storage import cached
from millrace.streaming.avro_topics import AvroTopic
from millrace.streaming.job import Job, Workspace

_JOB_NAME = "fleet_topic_chain"


def fleet_topic_chain(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    partitions: int = 8,
) -> DataFrame:
    """Merge both raw feeds into one ordered Avro topic and relay its unsafe events to another.

    Offsets are assigned by arrival time; on ties, messages sort before file lines. Records that
    fail to decode are quarantined in ``rejected``. Returns the records of both topics with
    ``key_seq``, their sequence number per topic and key.
    """
    with Job(spark, data, workspace, _JOB_NAME, ordered=True) as job:
        refined_topic = AvroTopic(
            job.folder, REFINED_TOPIC, TRACKING_FORMAT, partitions
        ).create()
        unsafe_topic = AvroTopic(
            job.folder, "problematic_driving", TRACKING_FORMAT
        ).create()
        quarantine = AppendTable(job.folder / "rejected")

        def publish_batch(records: DataFrame, batch_id: int) -> None:
            with cached(records):
                rejected = records.filter(f"NOT {IS_PUBLISHED}")
                quarantine.append(
                    rejected.drop("topic", "msg_key", "msg_value"), batch_id
                )
                accepted = project(
                    extend(
                        records.filter(IS_PUBLISHED),
                        file="if(feed = 'Tracking_SysB', origin, NULL)",
                    ),
                    "msg_value.*",
                    "msg_key",
                    "file",
                    "position",
                    origin="concat_ws(':', file, position)",
                    record_ts="arrived_at",
                )
                refined_topic.append(
                    accepted, batch_id, ["record_ts", "file", "position"], cache=False
                )

        job.each_batch(build_refined_records(job), publish_batch, "refine")
        job.catch_up()
        # Batches get no column pruning, so drop the decoded columns that the relay doesn't need.
        unsafe_records = unsafe_events(refined_topic.follow()).drop(*TRACKING_FIELDS)
        job.each_batch(unsafe_records, unsafe_topic.relay, "filter")
    all_records = union_all(refined_topic.read(), unsafe_topic.read())
    ranked = running_count(all_records, ["topic", "msg_key"], ["log_offset"], "rank")
    return project(
        ranked,
        *all_records.drop("msg_value").columns,
        key_seq="if(msg_key IS NULL, NULL, rank)",
        value_hex=to_hex("msg_value"),
    )


def read_refined_stream(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Read a workspace's refined topic as a ``vehicle_tracking`` stream for downstream jobs."""
    records = AvroTopic(
        workspace.folder(spark, _JOB_NAME), REFINED_TOPIC, TRACKING_FORMAT
    ).follow()
    return records.selectExpr(
        *LOG_POSITION, "record_ts", "msg_key AS row_key", *TRACKING_FIELDS
    )
