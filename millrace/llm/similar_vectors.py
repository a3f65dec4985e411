"""Group near-duplicate embeddings by cosine similarity, prefiltering with binary quantisation.

The codes and their error bound follow J. Gao and C. Long, "RaBitQ: Quantizing High-Dimensional
Vectors with a Theoretical Error Bound for Approximate Nearest Neighbor Search", SIGMOD 2024.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import binary_to_matrix, from_list_array
from millrace.llm.components import (
    EDGES_PER_TASK,
    relabel_edges,
    connected_components,
    min_reachable_nodes,
)
from millrace.llm.frames import iter_adjacent_groups, broadcast_if_small, map_partitions
from millrace.llm.tiles import Tile, map_tiles
from millrace.storage import store

_MAX_CELL_BITS = 40
_VALUES_PER_BATCH = 1 << 18


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        from_list_array(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class RotatedCodes:
    """Quantises randomly rotated unit vectors to sign bits plus a correction factor."""

    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        dim = unit_vectors.shape[1]
        if dim not in self._rotations:
            bits = 64 * math.ceil(dim / 64)
            q, r = np.linalg.qr(
                np.random.default_rng(self.seed).standard_normal((bits, dim))
            )
            self._rotations[dim] = (q * np.sign(np.diag(r))).T.astype(np.float32)
        return unit_vectors.astype(np.float32) @ self._rotations[dim]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed codes and the cosine similarity between each vector and its code."""
        rotated = self._rotate(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), factors

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased cosine estimates for encoded vectors (rows) against unit ``queries``
        (columns), and each row's standard error at cosine 0. At cosine c, the error scales by
        sqrt(1 - c^2)."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        bits = signs.shape[1]
        cosines = (signs / (factors[:, None] * math.sqrt(bits))) @ self._rotate(
            queries
        ).T
        return cosines, np.sqrt(np.maximum(1 - factors**2, 0) / (bits - 1)) / factors


@dataclass(frozen=True)
class _HyperplaneLshSearch:
    """Buckets each scope with multi-table random-hyperplane LSH and searches within buckets."""

    threshold: float
    miss_rate: float
    confidence: float
    codes: RotatedCodes

    def tables(self, bits: int) -> int:
        """Return the number of tables of 2^bits buckets needed for a pair at the threshold to
        collide with probability at least 1 - ``miss_rate``."""
        p_collision = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            1
            if p_collision == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-p_collision))
        )

    def cheapest_bits(self, scope_size: Column, move_cost: float) -> Column:
        """Choose the bit count that minimises per-vector cost: one shuffle and scan per table."""

        def estimate_cost(bits: int) -> Column:
            cost = (scope_size / 2.0**bits + move_cost) * float(self.tables(bits))
            return F.struct(cost.alias("cost"), F.lit(bits).alias("bits"))

        return F.array_min(F.array(*map(estimate_cost, range(_MAX_CELL_BITS))))["bits"]

    def _cells(self, vectors: np.ndarray, bits: int, table: int) -> np.ndarray:
        rng = np.random.default_rng([self.codes.seed, table + 1])
        return (vectors @ rng.standard_normal((vectors.shape[1], bits)) > 0) @ (
            1 << np.arange(bits)
        )

    def index(self, batches):
        """Yield each vector with its code and bucket, once per hash table."""
        for batch in batches:
            for group in iter_adjacent_groups([batch], ["size", "bits"]):
                bits = group["bits"][0].as_py()
                chunk_size = _VALUES_PER_BATCH // group["size"][0].as_py() + 1
                for start in range(0, len(group), chunk_size):
                    rows = group.slice(start, chunk_size)
                    vectors = _unit_vectors(rows["vector"])
                    codes, factors = self.codes.encode(vectors)
                    input_columns = rows.select(
                        ["id", "copies", "scope", "vector", "bits"]
                    ).columns
                    columns = *input_columns, pa.array(map(bytes, codes)), factors
                    for table in range(self.tables(bits)):
                        yield *columns, np.full(len(rows), table), self._cells(
                            vectors, bits, table
                        )

    def search(self, tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matched vector's id, with its link count and component root in this tile."""
        rows = tile.rows
        vectors = _unit_vectors(rows["vector"])
        codes = binary_to_matrix(rows["code"], "u1")
        factors = rows["factor"].to_numpy()
        cosines, std_errors = self.codes.estimate(
            codes[tile.left], factors[tile.left], vectors[tile.right]
        )
        # The small constant allows for float32 rounding error.
        margins = self.confidence * math.sqrt(1 - self.threshold**2) * std_errors + 1e-4
        candidates = cosines >= (self.threshold - margins)[:, None]

        left = np.flatnonzero(candidates.any(axis=1))
        right = np.flatnonzero(candidates.any(axis=0))
        exact_cosines = vectors[tile.left[left]] @ vectors[tile.right[right]].T
        candidates[np.ix_(left, right)] &= exact_cosines >= self.threshold
        left, right = tile.pairs(candidates)

        # Deduplicate across tables: count a pair only in the first table where it collides.
        for prev_table in range(rows["table"][0].as_py()):
            if len(left):
                buckets = self._cells(vectors, rows["bits"][0].as_py(), prev_table)
                is_new = buckets[left] != buckets[right]
                left, right = left[is_new], right[is_new]
        ids = rows["id"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(ids))
        link_counts += np.bincount(right, copies[left], len(ids))
        roots = min_reachable_nodes(len(ids), left, right)
        has_links = link_counts > 0
        return (
            ids[has_links],
            link_counts[has_links].astype(np.int64),
            ids[roots[has_links]],
        )


def similar_vector_groups(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    miss_rate: float = 1e-4,
    confidence: float = 6.0,
    move_cost: float = 500,
    block_rows: int = 1024,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Group the near-duplicates in ``vectors_df(vec_id, embedding)`` into connected components.

    Returns one row per id, with ``n_links``, ``component_id`` and ``kept``. Two vectors are linked
    if they have the same dimension, the same non-null value of ``within`` (unless that is None)
    and a double-precision cosine similarity of at least ``threshold``. ``component_id`` is the
    smallest id in the component, and that vector is marked ``kept``.

    Identical vectors are deduplicated first. Each scope (``within`` value and dimension) is
    bucketed by random-hyperplane LSH. The bucket count minimises cost, assuming that shuffling a
    vector costs ``move_cost`` comparisons, and enough tables are used to miss a pair at the
    threshold with probability at most ``miss_rate``. Buckets are searched exhaustively, in tiles
    of two blocks of ``block_rows``. A pair is verified exactly unless its estimate is more than
    ``confidence`` standard errors below the threshold.

    Vectors that are null, empty, zero, or contain a null or non-finite value are never linked.
    Duplicate rows count once; an id with different vectors gets the sum of their links and the
    smallest component id. Rows with a null id and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    lsh = _HyperplaneLshSearch(threshold, miss_rate, confidence, RotatedCodes())
    input_df = vectors_df.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("embedding").alias("vector"),
        (F.col(within) if within else F.lit(0)).alias("label"),
    )
    valid_df = input_df.filter(
        """label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
    ).withColumns(
        {
            "size": F.size("vector"),
            "scope": F.xxhash64("label", F.size("vector")),
            "hash": F.xxhash64("label", "vector"),
            "second_hash": F.xxhash64("vector", "label"),
        }
    )
    hash_cols = ["hash", "second_hash"]
    members_df = store(valid_df.select("id", *hash_cols).distinct(), "members")
    canonical_df = members_df.groupBy(*hash_cols).agg(
        F.min("id").alias("owner"), F.count("*").alias("copies")
    )
    deduped_df = (
        valid_df.drop("label").dropDuplicates(hash_cols).join(canonical_df, hash_cols)
    )
    # Assign surrogate ids to avoid skew: vectors that share an id would all hash to one block.
    deduped_df = store(
        deduped_df.withColumn("id", F.monotonically_increasing_id()), "vectors"
    )

    bits = lsh.cheapest_bits(F.col("count"), move_cost).alias("bits")
    scope_bits_df = store(
        deduped_df.groupBy("scope").count().select("scope", bits), "scopes"
    )
    sorted_df = deduped_df.join(
        broadcast_if_small(scope_bits_df), "scope"
    ).sortWithinPartitions("size", "bits")
    vector_type = deduped_df.schema["vector"].dataType.simpleString()
    index_schema = f"""id bigint, copies bigint, scope bigint, vector {vector_type}, bits int, code binary,
        factor float, table int, cell bigint"""
    index_df = map_partitions(sorted_df, index_schema, lsh.index)
    bucket_key = F.xxhash64("scope", "table", "cell")
    index_df = index_df.withColumn("group", bucket_key).drop("scope", "cell")

    n_blocks = F.ceil(F.count("*") / block_rows).alias("partners")
    large_buckets_df = store(
        index_df.groupBy("group").agg(n_blocks).filter("partners > 1"), "crowded"
    )
    blocked_df = (
        index_df.join(broadcast_if_small(large_buckets_df), "group", "left")
        .fillna(1, "partners")
        .withColumn("block", F.pmod(F.xxhash64("id"), "partners"))
    )
    matches_df = store(
        map_tiles(blocked_df, "a bigint, links bigint, b bigint", lsh.search), "found"
    )
    edges_df = relabel_edges(
        matches_df.filter("a != b").select("a", "b").distinct(), deduped_df
    )
    components_df = connected_components(edges_df, links_per_task).toDF(
        "owner", "component"
    )

    link_counts_df = matches_df.groupBy(F.col("a").alias("id")).agg(
        F.sum("links").alias("links")
    )
    results_df = (
        deduped_df.join(link_counts_df, "id", "left")
        .join(components_df, "owner", "left")
        .selectExpr(
            *hash_cols,
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(component, owner) AS component",
        )
    )
    assignments_df = members_df.join(store(results_df, "outcomes"), hash_cols).select(
        "id", "links", "component"
    )
    return (
        assignments_df.union(input_df.selectExpr("id", "0", "id"))
        .groupBy(F.col("id").alias("vec_id"))
        .agg(F.sum("links").alias("n_links"), F.min("component").alias("component_id"))
        .withColumn("kept", F.expr("vec_id = component_id"))
    )
