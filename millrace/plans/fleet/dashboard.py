"""Alerts and tile updates for the dispatcher dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json import to_json_string
from millrace.functions.sql import struct
from millrace.functions.text import concat_non_null
from millrace.operators.changelog import LOG_ORDER
from millrace.operators.geofence import locate_in_fences
from millrace.operators.serving import add_pie_chart_columns, add_text_tile_columns
from millrace.operators.windows import counts_as_map
from millrace.plans.fleet.counts import maintain_counts, count_unsafe_events
from millrace.plans.fleet.drivers import publish_with_driver
from millrace.plans.fleet.geofences import (
    VEHICLE_KEY,
    destination_fences,
    select_positions,
)
from millrace.plans.fleet.model import unsafe_events
from millrace.sinks.tables import AppendTable, UpdatedTable
from millrace.sinks.topics import LOG_POSITION, to_records
from millrace.sources.tables import Tables
from millrace.storage import cached
from millrace.streaming.job import Job, Workspace
from millrace.streaming.running import PREVIOUS, RunningValue

ARRIVAL_MESSAGE = concat_non_null(
    "'Vehicle '", "string(vehicle_id)", "' is near its destination'"
)


def tile_records(
    rows: DataFrame, message: str, key: str, origin: Sequence[str] = LOG_POSITION
) -> DataFrame:
    """Build topic records that display a message on the dashboard's text tile."""
    value = to_json_string(struct("tile", key="tile_key", data="data"))
    return to_records(
        add_text_tile_columns(rows, message),
        origin,
        topic="'dashboard'",
        key=key,
        value=value,
    )


def _read_tiles(records: DataFrame, key: str) -> DataFrame:
    fields = "json_tuple(msg_value, 'tile', 'key', 'data') AS (tile, tile_key, data)"
    tiles = records.selectExpr(*LOG_POSITION, f"msg_key AS {key}", fields)
    message = "get_json_object(data, '$.message') AS message"
    return tiles.selectExpr(*LOG_POSITION, key, "tile", "tile_key", message, "data")


def arrival_alerts(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish an alert each time a vehicle enters its destination geofence.

    Positions arriving after newer ones for the same vehicle were processed go to ``late`` instead.
    """
    with Job(spark, data, workspace, "arrival_alerts", ordered=True) as job:
        fences = destination_fences(job.table("shipment_changes"))
        last_status = RunningValue(
            job.folder / "last_positions",
            PREVIOUS,
            VEHICLE_KEY,
            LOG_ORDER,
            late=job.folder / "late",
        )
        dashboard = AppendTable(job.folder / "topics")

        def publish_alerts(batch: DataFrame, batch_id: int) -> None:
            located = locate_in_fences(batch, fences, VEHICLE_KEY)
            with cached(
                located.selectExpr(*VEHICLE_KEY, *LOG_POSITION, "inside")
            ) as statuses:
                with_previous = last_status.advance(
                    statuses, batch_id, "inside", "was_inside"
                )
                arrivals = with_previous.filter("inside AND NOT was_inside")
                dashboard.append(
                    tile_records(arrivals, ARRIVAL_MESSAGE, "vehicle_id"), batch_id
                )

        job.each_batch(select_positions(job.stream("vehicle_tracking")), publish_alerts)
    return _read_tiles(dashboard.read(), "vehicle_id")


def driver_violation_tiles(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish a message with the driver name and violation type for each unsafe event."""
    message = concat_non_null(
        "driver_row.first_name", "' '", "driver_row.last_name", "' '", "event_type"
    )
    with Job(spark, data, workspace, "driver_violation_tiles") as job:
        unsafe = unsafe_events(job.stream("vehicle_tracking"))
        events = unsafe.selectExpr(*LOG_POSITION, "driver_id", "event_type")
        build_records = partial(tile_records, message=message, key="driver_id")
        dashboard = publish_with_driver(job, events, build_records)
    return _read_tiles(dashboard.read(), "driver_id")


def hourly_pie_tiles(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain one pie chart of unsafe event types per hour, updated when its counts change."""
    with Job(spark, data, workspace, "hourly_pie_tiles") as job:
        charts = UpdatedTable(job.folder / "charts", ["win_start"])

        def update_charts(counts: DataFrame, batch_id: int) -> None:
            changed_windows = counts.filter(f"batch_id = {batch_id}").select(
                "win_start"
            )
            affected_counts = counts.join(changed_windows, "win_start", "left_semi")
            slices = counts_as_map(affected_counts, ["win_start"], "event_type", "nof")
            charts.replace(add_pie_chart_columns(slices, "Last Hour"), batch_id)

        maintain_counts(
            job, count_unsafe_events(job.stream("vehicle_tracking")), update_charts
        )
    counts_expr = "array_join(transform(map_entries(counts), e -> concat(e.key, '=', e.value)), '|')"
    output_columns = (
        "win_start",
        "tile",
        "tile_key",
        "title",
        f"{counts_expr} AS counts",
        "data",
    )
    return charts.read().selectExpr(*output_columns)
