"""Current shipments and their destinations, built from the shipment table's CDC stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.changelog import get_latest_rows
from millrace.operators.projection import project, summarize
from millrace.sinks.tables import KeyedTable, UpdatedTable
from millrace.sources.tables import Tables
from millrace.streaming.job import Job, Workspace

NOT_DELETED = "op != 'd'"

# A vehicle's shipments share a bucket when their IDs differ only in this many low-order bits.
_ID_BUCKET_BITS = 12


def last_shipment_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each shipment.

    Deletes are kept as tombstones so that late-arriving changes cannot restore a deleted shipment.
    """
    return get_latest_rows(changes, ["shipment_id"], ["log_pos"])


def shipment_current_table(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain the table of current shipments, handling out-of-order changes."""
    with Job(spark, data, workspace, "shipment_current_table") as job:
        table = job.maintain(
            job.stream("shipment_changes"), "shipments", last_shipment_changes
        )
    return table.read().filter(NOT_DELETED).drop("log_pos", "op")


def _aggregate_shipment_lists(shipments: DataFrame) -> DataFrame:
    """Return the shipment count and the concatenated IDs and destinations for each vehicle.

    Aggregates in two stages to limit skew: ID buckets are sorted and concatenated in parallel, so
    the final task for a vehicle with many shipments only has to combine the partial results.
    """

    def concat_by_keys(entries: DataFrame, *keys: str) -> DataFrame:
        sorted_parts = "sort_array(collect_list(struct(place, ids, wkts)))"
        grouped = summarize(
            entries, *keys, n="sum(n)", any_wkt="count(wkts) > 0", parts=sorted_parts
        )
        return project(
            grouped,
            "vehicle_id",
            "n",
            place="parts[0].place",
            ids="if(n > 0, array_join(parts.ids, ','), NULL)",
            wkts="if(any_wkt, array_join(parts.wkts, ';'), NULL)",
        )

    shipment_entries = project(
        shipments,
        "vehicle_id",
        n="int(shipment_id IS NOT NULL)",
        place="shipment_id",
        ids="string(shipment_id)",
        wkts="target_wkt",
    )
    per_vehicle = concat_by_keys(
        concat_by_keys(
            shipment_entries, "vehicle_id", f"shiftright(place, {_ID_BUCKET_BITS})"
        ),
        "vehicle_id",
    )
    return project(
        per_vehicle,
        "vehicle_id",
        n_shipments="n",
        shipment_ids="ids",
        target_wkts="coalesce(wkts, '')",
    )


def shipments_by_vehicle(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain each vehicle's destination list, removing reassigned and deleted shipments.

    Each micro-batch rebuilds only the lists of its shipments' current and previous vehicles.
    """
    with Job(spark, data, workspace, "shipments_by_vehicle") as job:
        shipments = KeyedTable(job.folder / "shipments", last_shipment_changes)
        vehicle_lists = UpdatedTable(job.folder / "lists", ["vehicle_id"])

        def rebuild_lists(changes: DataFrame, batch_id: int) -> None:
            shipments.upsert(changes, batch_id)
            current = shipments.before(batch_id + 1).filter(NOT_DELETED)
            if (previous := shipments.before(batch_id)) is not None:
                changed_ids = changes.select("shipment_id").distinct()
                superseded = previous.join(changed_ids, "shipment_id", "left_semi")
                affected_vehicles = (
                    superseded.unionByName(changes).select("vehicle_id").distinct()
                )
                # Keep a row for affected vehicles with no shipments left, to clear their old lists.
                current = current.join(
                    affected_vehicles, "vehicle_id", "left_semi"
                ).unionByName(affected_vehicles, allowMissingColumns=True)
            vehicle_lists.replace(
                _aggregate_shipment_lists(current.filter("vehicle_id IS NOT NULL")),
                batch_id,
            )

        job.each_batch(
            job.stream("shipment_changes").drop("create_ts", "update_ts"), rebuild_lists
        )
    return vehicle_lists.read().filter("n_shipments > 0").drop("batch_id")
