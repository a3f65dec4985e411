"""Pairwise comparison within arbitrarily large groups, using tasks of bounded size.

Each group is split into blocks, and each pair of blocks to compare forms a tile. Tiles are
distributed across the cluster and return results per member, never per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import min_reachable_nodes
from millrace.llm.frames import iter_adjacent_groups, broadcast_if_small, map_partitions
from millrace.storage import store


@dataclass(frozen=True)
class Tile:
    """The rows of two blocks, indexed by ``left`` and ``right`` (equal for a self-comparison)."""

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the unique pairs selected by a left-by-right mask."""
        left_idx, right_idx = np.nonzero(mask)
        left_idx = self.left[left_idx]
        right_idx = self.right[right_idx]
        is_ordered = left_idx < right_idx
        return left_idx[is_ordered], right_idx[is_ordered]


def map_tiles(
    members: DataFrame, schema: str, compare: Callable[[Tile], Sequence]
) -> DataFrame:
    """Apply ``compare`` to each tile and return its output columns as a DataFrame.

    Each member belongs to one ``block`` of its ``group`` and is compared with the blocks numbered
    below ``partners``. This relation between blocks must be symmetric.
    """
    keys = ["group", "low", "high"]
    partner = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    partitioned = (
        members.withColumn("partner", partner)
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "partners")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "block")
    )

    def compare_partition(batches):
        for rows in iter_adjacent_groups(batches, keys):
            blocks = rows["block"].to_numpy()
            left, right = (
                np.flatnonzero(blocks == rows[side][0].as_py()) for side in keys[1:]
            )
            if len(left) and len(right) and len(rows) > 1:
                columns = compare(Tile(rows, left, right))
                if len(columns[0]):
                    yield columns

    return map_partitions(partitioned, schema, compare_partition)


class Matcher(Protocol):
    """Compares two items to decide whether their ids are connected by an edge."""

    def match_rows(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean mask of the element-wise matches between two arrays."""

    def match_tile(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the pairs in a tile whose ``item`` values match."""


def find_spanning_edges(
    members: DataFrame, items: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges ``(a, b)`` between matching ids that connect all matching pairs in each group.

    ``members(group, id)`` defines the candidate groups. ``items(id, item, weight)`` has one row per
    id, with the value to compare and its contribution to the block size. Each member is first
    compared with its group's leader, which resolves a group of duplicates in linear time. Only
    members that do not match the leader are then compared with all other members, in tiles.
    """
    leader = F.min_by("id", F.xxhash64("id")).alias("leader")
    leaders = (
        members.groupBy("group")
        .agg(leader, F.count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = store(
        members.join(broadcast_if_small(store(leaders.drop("size"))), "group"),
        "members",
    )
    candidate_ids = broadcast_if_small(store(candidates.select("id").distinct()))
    items = store(items.join(candidate_ids, "id", "semi"), "items")

    def match_leaders(batches):
        for batch in batches:
            matches = matcher.match_rows(batch["item"], batch["leader_item"])
            yield batch.select(["id", "leader"]).filter(matches).columns

    pairs = (
        candidates.filter("id != leader")
        .select("id", "leader")
        .distinct()
        .join(items.selectExpr("id AS leader", "item AS leader_item"), "leader")
        .join(items.select("id", "item"), "id")
    )
    leader_edges = store(
        map_partitions(pairs, "id bigint, leader bigint", match_leaders), "followers"
    )

    # Members that match the leader form the group's core and need no comparison with each other.
    flagged = (
        candidates.filter("id != leader")
        .join(
            leader_edges.distinct().withColumn("core", F.lit(True)),
            ["id", "leader"],
            "left",
        )
        .join(items.select("id", "weight"), "id")
        .select("group", "id", "weight", F.col("core").isNotNull().alias("core"))
    )
    flagged = store(flagged, "marked")

    def count_blocks(is_core: bool):
        weight = F.when(F.col("core") == is_core, F.col("weight")).otherwise(0)
        return F.ceil(F.sum(weight) / block_weight)

    unresolved_groups = (
        flagged.groupBy("group")
        .agg(
            count_blocks(False).alias("loose"),
            count_blocks(True).alias("tight"),
            F.count("*").alias("size"),
        )
        .filter("loose > 0 AND size > 1")
    )
    member_blocks = flagged.join(
        broadcast_if_small(store(unresolved_groups)), "group"
    ).selectExpr(
        "group",
        "id",
        "IF(core, loose + pmod(xxhash64(id, 1), tight), pmod(xxhash64(id, 1), loose)) AS block",
        "IF(core, loose, loose + tight) AS partners",
    )

    def find_tile_edges(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        ids = tile.rows["id"].to_numpy()
        roots = ids[min_reachable_nodes(len(ids), *matcher.match_tile(tile))]
        return ids[ids != roots], roots[ids != roots]

    tile_edges = map_tiles(
        member_blocks.join(items.drop("weight"), "id"),
        "a bigint, b bigint",
        find_tile_edges,
    )
    return leader_edges.toDF("a", "b").union(tile_edges.distinct())
