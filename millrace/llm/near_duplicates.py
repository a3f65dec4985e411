"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

1. Compute a SetSketch and a shingle set digest per text in one pass. Deduplicate identical sets.
2. Bucket together sets that match on a band of registers (LSH banding).
3. Within each bucket, run a likelihood test on the registers to form candidate clusters.
4. Within each cluster, verify pairs by exact Jaccard similarity. Only candidate texts are reread.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import identifier
from millrace.llm.arrays import binary_to_matrix, row_indices, runs, split
from millrace.llm.components import EDGES_PER_TASK, relabel_edges, connected_components
from millrace.llm.frames import (
    with_arrow_columns,
    broadcast_if_small,
    iter_slices,
    repartition_if_small,
    sanitize_text,
    temp_column_name,
)
from millrace.llm.setsketch import SetSketch
from millrace.llm.tiles import Tile, find_spanning_edges
from millrace.llm.words import Words, ngram_hashes, to_utf8_bytes, ngram_starts
from millrace.storage import store

# A serialized sketch is the set size followed by the registers.
_SIZE_BYTES, _REGISTER_BYTES = 8, 2
# A text counts as one extra row in a block for every this many bytes.
_BYTES_PER_WEIGHT_UNIT = 8192
_PAIR_BATCH_SIZE = 16_384
_SHINGLE_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``width``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    words = Words.of([text.lower() for text in to_utf8_bytes(texts)])
    hashes = words.hashes()
    starts, shingle_counts = ngram_starts(words.counts, width)
    shingles = ngram_hashes(hashes, width)[starts]
    sets = []
    for text_shingles, word_hashes in zip(
        split(shingles, shingle_counts), split(hashes, words.counts)
    ):
        if len(text_shingles):
            text_shingles.sort()
            sets.append(
                text_shingles[np.append(True, text_shingles[1:] != text_shingles[:-1])]
            )
        else:
            sets.append(ngram_hashes(word_hashes, len(word_hashes)))
    return sets


@dataclass(frozen=True)
class _SketchMatcher:
    """Matches serialized sketches whose Jaccard similarity may meet the threshold."""

    sketch: SetSketch
    threshold: Fraction
    miss_rate: float

    def _plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        header_len = _SIZE_BYTES // _REGISTER_BYTES
        sizes = [
            side[:, :header_len].copy().view("<i8")[:, 0] for side in (left, right)
        ]
        comparison = self.sketch.compare(
            left[:, header_len:], right[:, header_len:], *sizes
        )
        return comparison.may_reach(float(self.threshold), self.miss_rate)

    def match_rows(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return self._plausible(
            binary_to_matrix(left, "<u2"), binary_to_matrix(right, "<u2")
        )

    def match_tile(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        sketches = binary_to_matrix(tile.rows["item"], "<u2")
        # Prefilter with Hoeffding's bound: skip the test for pairs with too few matching registers.
        num_registers = self.sketch.registers
        min_matches = num_registers * float(self.threshold) - math.sqrt(
            -num_registers * math.log(self.miss_rate) / 2
        )
        right_sketches = sketches[tile.right]
        match_counts = [
            (sketches[i] == right_sketches).sum(axis=1, dtype=np.uint16)
            for i in tile.left
        ]
        left_idx, right_idx = tile.pairs(np.array(match_counts) >= min_matches)
        is_candidate = np.zeros(len(left_idx), bool)
        for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            is_candidate[batch] = self._plausible(
                sketches[left_idx[batch]], sketches[right_idx[batch]]
            )
        return left_idx[is_candidate], right_idx[is_candidate]


def _meets_jaccard_threshold(
    threshold: Fraction, intersection_size, left_size, right_size
):
    union_size = left_size + right_size - intersection_size
    return threshold.denominator * intersection_size >= threshold.numerator * union_size


@dataclass(frozen=True)
class _ExactJaccardMatcher:
    """Matches texts whose exact Jaccard similarity meets the threshold."""

    width: int
    threshold: Fraction

    def _sets(self, texts: pa.Array):
        for batch in iter_slices(texts):
            yield from shingle_sets(batch, self.width)

    def match_rows(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        sizes = [
            (
                len(np.intersect1d(left_set, right_set, assume_unique=True)),
                len(left_set),
                len(right_set),
            )
            for left_set, right_set in zip(self._sets(left), self._sets(right))
        ]
        return _meets_jaccard_threshold(self.threshold, *np.array(sizes).T)

    def match_tile(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        sets = list(self._sets(tile.rows["item"]))
        sizes = np.array([len(shingles) for shingles in sets])
        # Compute all intersection sizes as a product of indicator matrices over shared shingles.
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        _, doc_freq = runs(shingles[order])
        rows = row_indices(sizes)[order[np.repeat(doc_freq > 1, doc_freq)]]
        columns = row_indices(doc_freq[doc_freq > 1])
        intersection_sizes = np.zeros((len(tile.left), len(tile.right)), np.int64)
        for start, length in zip(*runs(columns // _SHINGLE_BATCH_SIZE)):
            batch_columns = columns[start : start + length] % _SHINGLE_BATCH_SIZE
            indicator = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
            indicator[rows[start : start + length], batch_columns] = 1
            intersection_sizes += (
                indicator[tile.left] @ indicator[tile.right].T
            ).astype(np.int64)
        return tile.pairs(
            _meets_jaccard_threshold(
                self.threshold,
                intersection_sizes,
                sizes[tile.left, None],
                sizes[tile.right],
            )
        )


def sketch_documents(
    docs: DataFrame, width: int = 5, sketch: SetSketch = SetSketch()
) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``digest`` of the shingle set and its serialized ``sketch``."""

    def sketch_batch(texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in sets], "<i8")
        registers = sketch.sketch(np.concatenate(sets), sizes)
        serialized = [
            size.tobytes() + row.tobytes() for size, row in zip(sizes, registers)
        ]
        return (
            sizes,
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            serialized,
        )

    schema = "n_shingles bigint, digest binary, sketch binary"
    return with_arrow_columns(docs, sanitize_text("text"), schema, sketch_batch)


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per set (lowest owner) and that owner, as ``first``, per duplicated digest.

    Each row gets a surrogate key, ``id``, because document ids are not unique and using them as a
    join key would cause a many-to-many join.
    """
    digest_stats = sketches.groupBy("digest").agg(
        F.min("owner").alias("first"), F.count("*").alias("n")
    )
    canonical_ids = broadcast_if_small(
        store(digest_stats.filter("n > 1").drop("n"), "copies")
    )
    singletons = sketches.join(canonical_ids, "digest", "anti")
    canonical_rows = (
        sketches.join(canonical_ids, "digest")
        .filter("first = owner")
        .dropDuplicates(["digest"])
    )
    distinct_sets = singletons.unionByName(canonical_rows.drop("first")).select(
        F.monotonically_increasing_id().alias("id"), "owner", "text_hash", "sketch"
    )
    return store(distinct_sets, "distinct"), canonical_ids


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    sketch: SetSketch = SetSketch(),
    miss_rate: float = 3e-6,
    block_rows: int = 512,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each id in ``docs(doc_id, text)``.

    Two documents share an edge if their ``width``-word shingle sets have a Jaccard similarity of
    at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. There are no false positives. Banding and the two register
    tests each miss a pair exactly at the threshold with probability about ``miss_rate``, and more
    similar pairs far less often. Buckets are never capped: large ones are compared in tiles of two
    blocks of ``block_rows``.

    Null texts and texts with no words match nothing. Rows with the same id are treated as one
    document and counted in ``n_rows``; if their texts differ, the document gets the largest set
    size and the smallest component id. Rows with a null id and any other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("owner"),
        F.xxhash64(sanitize_text("text")).alias("text_hash"),
        sanitize_text("text").alias("text"),
    )
    sketches = store(
        sketch_documents(repartition_if_small(texts), width, sketch).drop("text"),
        "sketches",
    )
    distinct_sets, canonical_ids = _deduplicate_shingle_sets(
        sketches.filter("n_shingles > 0")
    )

    num_bands, band_width = sketch.bands(threshold, miss_rate)
    band_bytes = band_width * _REGISTER_BYTES
    band_registers = F.substring(
        "sketch", F.col("band") * band_bytes + _SIZE_BYTES + 1, band_bytes
    )
    buckets = distinct_sets.withColumn(
        "band", F.explode(F.lit(list(range(num_bands))))
    ).select(F.xxhash64("band", band_registers).alias("group"), "id")
    candidate_edges = find_spanning_edges(
        buckets,
        distinct_sets.selectExpr("id", "sketch AS item", "1 AS weight"),
        _SketchMatcher(sketch, min_similarity, miss_rate),
        block_rows,
    )
    candidate_clusters = connected_components(candidate_edges, links_per_task).toDF(
        "id", "group"
    )
    candidates = store(
        candidate_clusters.join(distinct_sets.drop("sketch"), "id"), "related"
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), ["owner", "text_hash"])
    verified_edges = find_spanning_edges(
        candidate_clusters,
        candidate_texts.dropDuplicates(["id"]).selectExpr(
            "id",
            "text AS item",
            f"1 + octet_length(text) div {_BYTES_PER_WEIGHT_UNIT} AS weight",
        ),
        _ExactJaccardMatcher(width, min_similarity),
        block_rows,
    )
    components = connected_components(
        relabel_edges(verified_edges, candidates), links_per_task
    )
    return (
        sketches.join(canonical_ids, "digest", "left")
        .withColumn("first", F.coalesce("first", "owner"))
        .join(components.toDF("first", "component"), "first", "left")
        .groupBy(F.col("owner").alias("doc_id"))
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.coalesce("component", "first")).alias("component_id"),
            F.count("*").alias("n_rows"),
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id = component_id AS kept",
            "n_rows",
        )
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``near_duplicate_groups`` group, keeping all columns.

    If several rows share the kept id, the row with the lowest hash is retained. Rows with a null
    id cannot be distinguished, so all of them are retained.
    """
    groups = near_duplicate_groups(docs, **options)
    duplicates = store(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept"), "duplicates"
    )
    passthrough_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    passthrough_docs = passthrough_docs.select(*map(identifier, docs.columns))
    non_unique_ids = duplicates.filter("kept").select("doc_id")
    if non_unique_ids.isEmpty():
        return passthrough_docs
    row_col = temp_column_name()
    row_structs = docs.select("doc_id", F.struct("*").alias(row_col))
    deduplicated = (
        row_structs.join(broadcast_if_small(non_unique_ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min_by(row_col, F.xxhash64(F.to_json(row_col))).alias(row_col))
    )
    return passthrough_docs.union(deduplicated.select(f"{row_col}.*"))
