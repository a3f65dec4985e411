"""Topic log jobs: offset lookup, slicing, compaction, backups and subscriptions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import literal
from millrace.functions.text import to_hex
from millrace.operators import logs
from millrace.operators.changelog import get_latest_rows
from millrace.operators.joins import enrich
from millrace.operators.projection import project, summarize
from millrace.sinks.archives import PartitionArchive
from millrace.sinks.tables import AppendTable, KeyedTable
from millrace.sources.tables import Tables, read_table
from millrace.storage import cached
from millrace.streaming.job import Job, Workspace
from millrace.streaming.running import TOTAL, RunningValue

_HEX_COLUMNS = {"key_hex": to_hex("msg_key"), "value_hex": to_hex("msg_value")}


def topic_offsets_at_time(
    spark: SparkSession,
    data: Tables,
    *,
    timestamp: datetime = datetime(2024, 10, 30, 12),
) -> DataFrame:
    """Return each partition's offset range and a consumer's start offset for ``timestamp``."""
    return logs.offsets_at(read_table(spark, data, "topic_records"), timestamp)


def topic_time_slice(
    spark: SparkSession,
    data: Tables,
    *,
    start: logs.Bound = datetime(2024, 10, 27),
    end: logs.Bound = datetime(2024, 10, 29),
    topics: Sequence[str] | None = None,
    partitions: Sequence[int] | None = None,
) -> DataFrame:
    """Replay each partition's records between two timestamps or offsets."""
    records = logs.filter_log(
        read_table(spark, data, "topic_records"), topics, partitions
    )
    sliced_df = logs.slice_log(records.drop("headers"), start, end)
    return project(
        sliced_df, *logs.PARTITION, "log_offset", "record_ts", **_HEX_COLUMNS
    )


def topic_tail(spark: SparkSession, data: Tables, *, n: int = 2) -> DataFrame:
    """Return the last ``n`` records of each partition."""
    tail_df = logs.tail(read_table(spark, data, "topic_records"), n)
    return project(
        tail_df, *logs.PARTITION, "from_end", "log_offset", "record_ts", **_HEX_COLUMNS
    )


def topic_compact(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    topics: Sequence[str] = ("accounts", "person-avro"),
) -> DataFrame:
    """Keep the latest record per key and partition. A tombstone (null value) deletes the key."""
    key_columns = ["msg_key", *logs.PARTITION]
    with Job(spark, data, workspace, "topic_compact") as job:
        compacted_table = KeyedTable(
            job.folder / "log",
            lambda df: get_latest_rows(df, key_columns, ["log_offset"]),
        )
        rejected_table = AppendTable(job.folder / "rejected")

        def compact_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                compacted_table.upsert(batch_df.filter("msg_key IS NOT NULL"), batch_id)
                rejected_table.append(batch_df.filter("msg_key IS NULL"), batch_id)

        job.each_batch(
            logs.filter_log(job.stream("topic_records"), topics), compact_batch
        )
    live_records = compacted_table.read().filter("msg_value IS NOT NULL")
    return project(live_records, *logs.PARTITION, "log_offset", **_HEX_COLUMNS)


def topic_partition_archive(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    topic: str = "truck_position",
    records_per_file: int = 100,
) -> DataFrame:
    """Archive a topic as JSON Lines, then read it back and summarize each partition directory."""
    with Job(spark, data, workspace, "topic_partition_archive") as job:
        archive = PartitionArchive(job.folder, topic, records_per_file)
        records = logs.filter_log(job.stream("topic_records"), [topic]).drop(
            "msg_key", "headers"
        )
        job.each_batch(records, archive.write)
    return summarize(
        archive.read(),
        "partition_no",
        folder=f"concat({literal(f'topics/{topic}/partition=')}, partition_no)",
        n_records="count(*)",
        n_null_values="count_if(value IS NULL)",
        first_offset="min(log_offset)",
        last_offset="max(log_offset)",
    )


def live_push_subscription(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    topics: Sequence[str] = (
        "truck_position",
        "truck_position_json",
        "sensor-readings",
    ),
    subscribed_at: datetime | None = datetime(2024, 10, 30, 12),
    consumer: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Push new records from ``topics`` to a consumer, with a running count per topic.

    The subscription starts from the latest offsets as of ``subscribed_at``, or as of the first run
    if it is ``None``. Start offsets persist across restarts. ``consumer`` receives each batch after
    it is stored; the last batch may be redelivered after a crash. Returns all records pushed so
    far.
    """
    with Job(spark, data, workspace, "live_push_subscription") as job:
        offsets = logs.offsets_at(
            logs.filter_log(job.table("topic_records"), topics),
            subscribed_at or datetime.max,
        )
        start_offset_expr = "coalesce(offset_at_time, end_offset)"
        start_offsets = project(
            offsets, *logs.PARTITION, start_offset=start_offset_expr
        )
        start_offsets = AppendTable(job.folder / "start_offsets").append(
            start_offsets, 0
        )
        arrival_order = ["record_ts", "log_offset", "partition_no"]
        running_count = RunningValue(
            job.folder / "counts", TOTAL, ["topic"], arrival_order
        )
        pushed_table = AppendTable(job.folder / "pushed")

        def push_batch(batch_df: DataFrame, batch_id: int) -> None:
            enriched_df = enrich(batch_df, start_offsets, logs.PARTITION)
            is_new = "start_offset IS NULL OR log_offset >= start_offset"
            with cached(enriched_df.filter(is_new).drop("start_offset")) as new_df:
                stored_df = pushed_table.append(
                    running_count.advance(new_df, batch_id, "1L", "n_records"), batch_id
                )
            if consumer is not None:
                consumer(stored_df)

        job.each_batch(logs.filter_log(job.stream("topic_records"), topics), push_batch)
    columns = (*logs.PARTITION, "log_offset", "record_ts", "n_records")
    return project(pushed_table.read(), *columns, **_HEX_COLUMNS)
