"""Poll a relational table of truck drivers and enrich events from it in a single job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.sql import EPOCH, array_literal, epoch_micros, struct
from millrace.operators.joins import enrich_as_of
from millrace.operators.projection import extend, project
from millrace.plans.fleet.drivers import (
    DRIVER_DETAIL_FIELDS,
    EVENT_FIELDS,
    enriched_records,
)
from millrace.plans.fleet.model import unsafe_events
from millrace.sinks.tables import AppendTable, KeyedTable
from millrace.sinks.topics import LOG_POSITION, to_records
from millrace.sources.database import Poller
from millrace.sources.tables import Tables
from millrace.storage import cached
from millrace.streaming.avro_topics import AvroFormat
from millrace.streaming.job import Job, Workspace
from millrace.streaming.joins import VersionHistory

DRIVER_FORMAT = AvroFormat(
    "Driver",
    2,
    """driver_id bigint, first_name string, last_name string, available string, birthdate int,
    last_update timestamp""",
)

_POLLED_RECORD_SCHEMA = (
    "last_update timestamp, topic string, msg_key bigint, msg_value binary, poll_no int"
)


def _to_topic_records(rows: DataFrame) -> DataFrame:
    message = DRIVER_FORMAT.message()
    return to_records(
        rows,
        ["last_update"],
        topic="'dispatching_driver'",
        key="driver_id",
        value=message,
    )


def _plan_polls(
    poll_table: KeyedTable, batch_id: int, poll_times: Sequence[datetime] | None
) -> DataFrame:
    """Persist a batch's poll schedule so retries reuse it, and return all polls planned so far."""
    previous_polls = poll_table.before(batch_id)
    num_completed = 0 if previous_polls is None else previous_polls.count()
    pending_times = (
        [datetime.now(UTC)] if poll_times is None else poll_times[num_completed:]
    )
    times_expr = (
        f"CAST({array_literal(map(epoch_micros, pending_times))} AS array<bigint>)"
    )
    new_polls = poll_table.folder.spark.sql(
        f"""SELECT pos + {num_completed + 1} AS poll_no, timestamp_micros(col) AS record_ts,
            {batch_id}L AS batch_id FROM posexplode({times_expr})"""
    )
    poll_table.upsert(new_polls, batch_id)
    return poll_table.before(batch_id + 1)


def sync_drivers(
    spark: SparkSession,
    source: Callable[[datetime], DataFrame],
    data: Tables,
    workspace: Workspace | None = None,
    *,
    poll_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Poll drivers into an Avro topic and enrich unsafe events from a lookup table built on it.

    ``source`` returns the relational table at a given poll time, e.g. ``lambda _: jdbc.read(spark)``.
    Each event is joined as of the latest poll at or before its ``record_ts``. Pass ascending
    ``poll_times`` to replay history. Otherwise the job runs continuously and polls before each
    batch, every 10 seconds unless the workspace sets a different trigger interval.
    """
    workspace = workspace or Workspace()
    if poll_times is None:
        workspace = replace(workspace, every=workspace.every or "10 seconds")
    with Job(spark, data, workspace, "driver_sync") as job:
        DRIVER_FORMAT.register(job.folder)
        poller = Poller(job.folder / "polled", "last_update", _to_topic_records)
        poller.topics.declare(StructType.fromDDL(_POLLED_RECORD_SCHEMA))
        poll_table = KeyedTable(job.folder / "polls", lambda rows: rows)
        driver_history = VersionHistory(
            job.folder / "lookup", ["driver_id"], "driver_row", ["poll_no"]
        )
        topic = AppendTable(job.folder / "topics")

        def poll_and_enrich(events: DataFrame, batch_id: int) -> None:
            all_polls = _plan_polls(poll_table, batch_id, poll_times)
            batch_polls = all_polls.filter(f"batch_id = {batch_id}")
            micros_by_poll = dict(
                batch_polls.selectExpr("poll_no", "unix_micros(record_ts)").collect()
            )
            for poll_no, micros in sorted(micros_by_poll.items()):
                poll_time = EPOCH + timedelta(microseconds=micros)
                poller.poll(source(poll_time), poll_no, poll_time)
            polled = DRIVER_FORMAT.decode(poller.topics.batch(*micros_by_poll)).join(
                batch_polls, "poll_no"
            )
            changes = project(
                polled,
                "driver_id",
                "record_ts",
                "poll_no",
                driver_row=struct(*DRIVER_DETAIL_FIELDS),
            )
            with cached(events), cached(
                driver_history.enrich(events, changes, batch_id)
            ) as enriched:
                with_poll_no = enrich_as_of(
                    extend(enriched, timeline="0"),
                    extend(all_polls, timeline="0"),
                    ["timeline"],
                    event_time="record_ts",
                    version_time="record_ts",
                    version_order=["poll_no"],
                    value="poll_no",
                )
                topic.append(
                    enriched_records(with_poll_no, [*LOG_POSITION, "poll_no"]), batch_id
                )

        unsafe = unsafe_events(job.stream("vehicle_tracking"))
        events = unsafe.selectExpr(
            *LOG_POSITION, "record_ts", "driver_id", *EVENT_FIELDS
        )
        if poll_times is None:
            # The rate source always emits a row, triggering a batch and a poll even with no events.
            heartbeat = (
                spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            events = events.unionByName(
                heartbeat.filter("value < 0").select(), allowMissingColumns=True
            )
        job.each_batch(events, poll_and_enrich)
    return topic.read().selectExpr(*LOG_POSITION, "poll_no", "msg_value.*")
