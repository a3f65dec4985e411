"""End-to-end vehicle pipeline, from the raw feeds to the hourly counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.fleet.counts import maintain_counts, count_unsafe_events
from millrace.plans.fleet.drivers import enriched_records, publish_with_driver
from millrace.plans.fleet.ingest import build_refined_records
from millrace.plans.fleet.model import TRACKING_FIELDS, unsafe_events
from millrace.plans.fleet.tracking import archive_hourly, maintain_vehicle_states
from millrace.sources.tables import Tables
from millrace.streaming.job import Job, Workspace

_FEED_ORDER = ("arrived_at", "origin", "position")


def fleet_safety_end_to_end(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    zone: str = "Europe/Zurich",
    records_per_file: int = 2000,
) -> DataFrame:
    """Refine both raw feeds, serve and archive them, and count unsafe events per hour and type.

    The feeds are parsed once into ``refined``, which also stores the rejected records. Four
    concurrent streams consume that topic, each with its own checkpoint, and maintain
    ``vehicle_states``, ``archive``, ``unsafe_events`` and ``counts``. Returns the counts.
    """
    with Job(spark, data, workspace, "fleet_safety_end_to_end") as job:
        refined = job.publish(build_refined_records(job), name="refined")
        job.catch_up()
        tracking = refined.follow().selectExpr("msg_value.*", *_FEED_ORDER)

        archive_hourly(job, tracking, zone, records_per_file)
        maintain_vehicle_states(job, tracking, _FEED_ORDER)
        hourly_counts = count_unsafe_events(
            tracking.filter("event_ms IS NOT NULL"), "event_ms"
        )
        counts_table = maintain_counts(job, hourly_counts)
        build_records = partial(
            enriched_records, origin=_FEED_ORDER, fields=TRACKING_FIELDS
        )
        publish_with_driver(
            job, unsafe_events(tracking), build_records, "unsafe_events"
        )
    return counts_table.read().drop("batch_id")
