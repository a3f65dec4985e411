"""Pattern matching and traversal for graphs stored as DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.functions.sql import literal
from millrace.operators.joins import enrich
from millrace.operators.projection import extend, project, summarize, union_all
from millrace.operators.sizing import can_broadcast
from millrace.storage import store

_JUMPS_PER_BROADCAST = 7


@dataclass(frozen=True)
class NodePattern:
    """A node filter with an optional ``label`` and a ``where`` predicate on node properties."""

    label: str | None = None
    where: str = "true"

    def select(self, nodes: DataFrame, endpoint: str) -> DataFrame:
        if self.label is not None:
            nodes = nodes.filter(f"array_contains(labels, {literal(self.label)})")
        return project(
            nodes.filter(self.where), **{f"{endpoint}_id": "id", endpoint: "struct(*)"}
        )


def match_edges(
    nodes: DataFrame,
    edges: DataFrame,
    source: NodePattern,
    edge_type: str,
    target: NodePattern,
) -> DataFrame:
    """Match ``(source)-[edge_type]->(target)``.

    Nodes have ``id``, ``labels`` and properties; edges have ``source_id``, ``target_id`` and
    ``edge_type``. Returns one row per matching pair, with both nodes as structs and ``n_edges``.
    """
    matching_edges = edges.filter(f"edge_type = {literal(edge_type)}")
    pairs = summarize(matching_edges, "source_id", "target_id", n_edges="count(*)")
    for endpoint, pattern in (("source", source), ("target", target)):
        pairs = enrich(
            pairs, pattern.select(nodes, endpoint), [f"{endpoint}_id"], "inner"
        )
    return pairs.selectExpr("source", "target", "n_edges")


def compute_depths(links: DataFrame) -> DataFrame:
    """Compute each node's depth as the number of parent links to its root.

    ``links`` has one row per ``id`` with a nullable ``parent``. A link to an unknown node counts
    toward the depth and ends the walk with ``is_complete`` false. A walk that enters a cycle has a
    null ``depth``.

    Uses pointer jumping: each iteration extends every active walk by its current node's walk, at
    least doubling its length, so a chain of n links takes at most about log2(n) iterations.
    """
    initial_walks = project(
        links, "id", at="parent", depth="bigint(parent IS NOT NULL)", is_complete="true"
    )
    newly_finished, active, n_active = _materialize_walks(initial_walks)
    finished = [newly_finished]
    while n_active:
        walks = union_all(active, *finished)
        # Broadcast joins need no shuffle, so several jumps can run in one iteration.
        for _ in range(_JUMPS_PER_BROADCAST if can_broadcast(walks) else 1):
            active = _jump_pointers(active, walks)
        prev_n_active = n_active
        newly_finished, active, n_active = _materialize_walks(active)
        finished.append(newly_finished)
        # The walk closest to terminating always finishes, so no progress means only cycles remain.
        if n_active == prev_n_active:
            break
    cyclic = extend(active, depth="bigint(NULL)", is_complete="false")
    return union_all(*finished, cyclic).drop("at")


def _materialize_walks(walks: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Materialize ``walks`` and return the finished walks, active walks and active count."""
    materialized = store(walks, "walks")
    active = materialized.filter("at IS NOT NULL")
    return materialized.filter("at IS NULL"), active, active.count()


def _jump_pointers(active: DataFrame, walks: DataFrame) -> DataFrame:
    jump_targets = project(walks, at="id", onward="struct(at, depth, is_complete)")
    return project(
        enrich(active, jump_targets, ["at"]),
        "id",
        at="onward.at",
        depth="try_add(depth, if(onward IS NULL, 0, onward.depth))",
        is_complete="if(at IS NULL, is_complete, coalesce(onward.is_complete, false))",
    )
