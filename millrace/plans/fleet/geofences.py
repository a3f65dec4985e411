"""Geofence jobs that track vehicles relative to their destination or to a fixed zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.geo import fence_status, fence_transition, is_polygon
from millrace.functions.sql import struct
from millrace.operators.changelog import LOG_ORDER, get_first_rows, get_top_n_rows
from millrace.operators.geofence import (
    HAS_POSITION,
    locate_in_fences,
    prepare_fences,
    in_zone_condition,
)
from millrace.operators.ordered import previous_value
from millrace.operators.projection import extend, project, summarize
from millrace.plans.fleet.shipments import NOT_DELETED, last_shipment_changes
from millrace.sinks.tables import KeyedTable
from millrace.sinks.topics import LOG_POSITION
from millrace.sources.tables import Tables, read_table
from millrace.storage import store
from millrace.streaming.job import Job, Workspace

# Default monitored zone: a polygon around St. Louis.
MONITORED_ZONE_WKT = (
    "POLYGON ((-90.626220703125 38.80118939192329, -90.62347412109375 38.460041065720446, "
    "-90.06866455078125 38.436379603, -90.04669189453125 38.792626957868904, "
    "-90.626220703125 38.80118939192329))"
)

VEHICLE_KEY = ["vehicle_id"]


def destination_fences(shipment_changes: DataFrame) -> DataFrame:
    """Return each vehicle's geofence, from its lowest-ID current shipment with a valid polygon."""
    latest_changes = last_shipment_changes(
        shipment_changes.drop("create_ts", "update_ts")
    )
    assigned_shipments = latest_changes.filter(
        f"{NOT_DELETED} AND vehicle_id IS NOT NULL"
    )
    valid_shipments = assigned_shipments.filter(is_polygon("target_wkt"))
    polygons = valid_shipments.selectExpr("vehicle_id", "shipment_id", "target_wkt")
    return prepare_fences(
        get_first_rows(polygons, VEHICLE_KEY, ["shipment_id"]), "target_wkt"
    )


def select_positions(tracking: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns needed for geofencing from records with a vehicle ID and coordinates."""
    positions = tracking.filter(f"vehicle_id IS NOT NULL AND {HAS_POSITION}")
    return positions.selectExpr(
        *LOG_POSITION, "vehicle_id", "latitude", "longitude", *extra_columns
    )


def _locate_historical_positions(
    spark: SparkSession, data: Tables, *extra_columns: str
) -> DataFrame:
    fences = destination_fences(read_table(spark, data, "shipment_changes"))
    tracking = read_table(spark, data, "vehicle_tracking")
    return locate_in_fences(
        select_positions(tracking, *extra_columns), fences, VEHICLE_KEY
    )


def geofence_position_status(spark: SparkSession, data: Tables) -> DataFrame:
    """Classify each position as inside or outside its vehicle's destination geofence."""
    located = _locate_historical_positions(spark, data)
    status = fence_status("inside")
    return project(located, *LOG_POSITION, "vehicle_id", "shipment_id", status=status)


def geofence_transitions(spark: SparkSession, data: Tables) -> DataFrame:
    """Detect destination geofence entries and exits, ordering positions by device event time."""
    columns = [*LOG_POSITION, "vehicle_id", "event_ms"]
    with_event_time = _locate_historical_positions(spark, data, "event_ms").filter(
        "event_ms IS NOT NULL"
    )
    located = store(with_event_time.selectExpr(*columns, "inside"), "located")
    order_by = ["event_ms", *LOG_ORDER]
    with_previous = previous_value(
        located, VEHICLE_KEY, order_by, previous="struct(event_ms, inside)"
    )
    return project(
        with_previous.filter("inside != previous.inside"),
        *columns,
        previous_event_ms="previous.event_ms",
        transition="if(inside, 'ENTERING', 'LEAVING')",
    )


def _merge_statuses(rows: DataFrame) -> DataFrame:
    """Keep each vehicle's last two positions in ``recent``, newest first, and derive its status."""
    recent = "slice(sort_array(flatten(collect_list(recent)), false), 1, 2)"
    current_status, previous_status = (
        fence_status(f"get(recent, {i}).inside") for i in (0, 1)
    )
    return extend(
        summarize(rows, *VEHICLE_KEY, recent=recent),
        status_before=previous_status,
        status_now=current_status,
        transition=fence_transition(previous_status, current_status),
    )


def _maintain_statuses(
    job: Job, locate: Callable[[DataFrame], DataFrame]
) -> KeyedTable:
    """Maintain each vehicle's geofence status, checking only its last two positions per batch."""
    table = KeyedTable(job.folder / "statuses", _merge_statuses)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest_first = [f"{column} DESC" for column in LOG_ORDER]
        located = locate(get_top_n_rows(batch, VEHICLE_KEY, newest_first, 2, "recency"))
        recent = project(
            located, *VEHICLE_KEY, recent=f"array({struct(*LOG_ORDER, 'inside')})"
        )
        table.upsert(recent, batch_id)

    job.each_batch(select_positions(job.stream("vehicle_tracking")), upsert)
    return table


def geofence_fixed_zone(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    zone: str = MONITORED_ZONE_WKT,
) -> DataFrame:
    """Maintain each vehicle's previous and current status relative to ``zone``, a WKT polygon."""
    with Job(spark, data, workspace, "geofence_fixed_zone") as job:
        is_inside = in_zone_condition(spark, zone)
        table = _maintain_statuses(job, lambda rows: extend(rows, inside=is_inside))
    return table.read().drop("recent")


def geofence_status_stream(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a table of each vehicle's geofence status: outside, entering, inside or leaving."""
    with Job(spark, data, workspace, "geofence_status_stream") as job:
        fences = destination_fences(job.table("shipment_changes"))
        table = _maintain_statuses(
            job, lambda rows: locate_in_fences(rows, fences, VEHICLE_KEY)
        )
    return project(
        table.read(),
        *VEHICLE_KEY,
        status="transition",
        last_offset="recent[0].log_offset",
    )
