"""Detect arrivals by joining vehicle positions with changing shipment destinations."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions import geo
from millrace.functions.sql import epoch_micros, struct
from millrace.operators.geofence import prepare_fences
from millrace.operators.intervals import min_active_value
from millrace.operators.joins import enrich
from millrace.operators.ordered import previous_value
from millrace.operators.projection import extend, project, union_all
from millrace.plans.fleet.dashboard import ARRIVAL_MESSAGE, tile_records
from millrace.plans.fleet.geofences import VEHICLE_KEY, select_positions
from millrace.plans.fleet.model import ARRIVAL_ORDER
from millrace.plans.fleet.shipments import NOT_DELETED, last_shipment_changes
from millrace.sinks.tables import AppendTable, KeyedTable
from millrace.sinks.topics import LOG_POSITION, to_records
from millrace.sources.tables import Tables
from millrace.storage import Location, cached
from millrace.streaming.job import Job, Workspace
from millrace.streaming.joins import VersionHistory, foreach_batch_pair
from millrace.streaming.running import MAXIMUM, PREVIOUS, RunningValue

_ORIGIN_COLUMNS = (*LOG_POSITION, "record_ts")
_STATUS_RECORD_SCHEMA = """partition_no int, log_offset bigint, record_ts timestamp, topic string,
    msg_key bigint, msg_value struct<vehicle_id: bigint, shipment_id: bigint, status: string>"""

_MIN_EPOCH_MICROS = epoch_micros(datetime.min)


class _DestinationFenceTracker:
    """Maintains the shipment table and derives per-vehicle geofence updates from its changes."""

    def __init__(self, folder: Location):
        self._shipments = KeyedTable(folder / "shipments", last_shipment_changes)
        self._clock = RunningValue(
            folder / "clock",
            MAXIMUM,
            ["log"],
            ["log_pos"],
            late=folder / "late_changes",
        )
        self._assignments = AppendTable(folder / "assignments")

    @contextmanager
    def fence_changes(self, changes: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield updates with ``vehicle_id`` and a nullable ``fence``, valid from ``record_ts``.

        Write the result inside the ``with`` block, while the underlying timeline is still cached.
        """
        with cached(changes.distinct()) as deduplicated:
            states = self._states(deduplicated, batch_id)
            intervals = previous_value(
                states, ["shipment_id"], ["~log_pos"], end="start"
            )
            is_valid = f"{NOT_DELETED} AND vehicle_id IS NOT NULL AND {geo.is_polygon('target_wkt')}"
            assignments = self._assignments.append(intervals.filter(is_valid), batch_id)

        # Spark infers this filter for only one side of the timeline's self-join. Applying it to
        # both sides lets them reuse the same scan and shuffle.
        filtered = assignments.filter("vehicle_id IS NOT NULL")
        timeline = min_active_value(
            extend(filtered, value=struct("shipment_id", "log_pos")), VEHICLE_KEY
        )
        updates = project(
            timeline.filter(f"time >= {_MIN_EPOCH_MICROS}"),
            *VEHICLE_KEY,
            "time",
            "value.log_pos",
        )
        fences = prepare_fences(
            assignments.select("log_pos", "shipment_id", "target_wkt"), "target_wkt"
        )
        # Cache the timeline because the join samples it for skewed keys before reading it.
        with cached(updates):
            yield project(
                enrich(updates, fences, ["log_pos"]),
                *VEHICLE_KEY,
                record_ts="timestamp_micros(time)",
                batch_id=f"{batch_id}L",
                fence=f"if(log_pos IS NULL, NULL, {struct('shipment_id', 'edges', 'box')})",
            )

    def _states(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return new shipment states with ``start`` times, plus affected vehicles' prior states."""
        self._shipments.upsert(changes, batch_id)
        snapshot = self._shipments.before(batch_id)
        prior_states = []
        if snapshot is not None:
            replaced = snapshot.join(
                changes.select("shipment_id"), "shipment_id", "left_semi"
            )
            with_prior_log_pos = changes.join(
                project(replaced, "shipment_id", seen="log_pos"), "shipment_id", "left"
            )
            changes = with_prior_log_pos.filter("seen IS NULL OR seen < log_pos").drop(
                "seen"
            )
            vehicles = union_all(replaced, changes).select(VEHICLE_KEY).distinct()
            prior_states = [
                extend(
                    snapshot.join(vehicles, VEHICLE_KEY, "left_semi"),
                    start=f"{_MIN_EPOCH_MICROS - 1}",
                )
            ]
        update_micros = f"coalesce(unix_micros(update_ts), {_MIN_EPOCH_MICROS})"
        new_states = self._clock.advance(
            extend(changes, log="0"), batch_id, update_micros, "start"
        )
        return union_all(new_states.drop("log"), *prior_states)


def shipment_arrival_end_to_end(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish a dashboard alert when a vehicle reaches the destination assigned at that time.

    A shipment change takes effect at the running maximum of ``update_ts`` in log order. A
    vehicle's geofence comes from its lowest-ID shipment with a polygon at that time. Status changes
    are published to ``statuses``, and a second stream converts ``ENTERING`` events into alerts.
    """
    with Job(
        spark, data, workspace, "shipment_arrival_end_to_end", ordered=True
    ) as job:
        fence_tracker = _DestinationFenceTracker(job.folder)
        fence_history = VersionHistory(
            job.folder / "fences", VEHICLE_KEY, "fence", ["batch_id"]
        )
        last_status = RunningValue(
            job.folder / "last_statuses",
            PREVIOUS,
            VEHICLE_KEY,
            ARRIVAL_ORDER,
            late=job.folder / "late",
        )
        statuses = AppendTable(job.folder / "statuses")
        statuses.declare(StructType.fromDDL(_STATUS_RECORD_SCHEMA))
        is_inside = geo.covers("fence.edges", "fence.box", "longitude", "latitude")

        def publish_status_changes(
            positions: DataFrame, changes: DataFrame, batch_id: int
        ) -> None:
            with fence_tracker.fence_changes(changes, batch_id) as new_fences:
                enriched = fence_history.enrich(positions, new_fences, batch_id)
            with_status = project(
                enriched.filter("fence IS NOT NULL"),
                *_ORIGIN_COLUMNS,
                *VEHICLE_KEY,
                "fence.shipment_id",
                status=geo.fence_status(is_inside),
            )
            with cached(with_status):
                with_previous = last_status.advance(
                    with_status, batch_id, "status", "was"
                )
                updates = to_records(
                    with_previous.filter("NOT status <=> was"),
                    _ORIGIN_COLUMNS,
                    topic="'geofence_status'",
                    key="vehicle_id",
                    value=struct(
                        *VEHICLE_KEY,
                        "shipment_id",
                        status=geo.fence_transition("was", "status"),
                    ),
                )
                statuses.append(updates, batch_id)

        tracking = select_positions(job.stream("vehicle_tracking"), "record_ts")
        foreach_batch_pair(
            job, tracking, job.stream("shipment_changes"), publish_status_changes
        )
        job.catch_up()
        arrivals = (
            statuses.follow()
            .selectExpr(*_ORIGIN_COLUMNS, "msg_value.*")
            .filter("status = 'ENTERING'")
        )
        origin_columns = [*_ORIGIN_COLUMNS, "shipment_id"]
        dashboard = job.publish(
            tile_records(arrivals, ARRIVAL_MESSAGE, "vehicle_id", origin_columns)
        )
    return project(
        dashboard.published(),
        *_ORIGIN_COLUMNS,
        "msg_key AS vehicle_id",
        "shipment_id",
        message="get_json_object(get_json_object(msg_value, '$.data'), '$.message')",
    )
