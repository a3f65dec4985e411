"""Document tokenization and sequence packing with the sum-of-squares bin packing algorithm."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import (
    BATCH_BYTES,
    broadcast_if_small,
    map_partitions,
    iter_slices,
    sanitize_text,
    temp_column_name,
)
from millrace.llm.tokenizing import BatchTokenizer
from millrace.session import register_pickle_by_value
from millrace.storage import store

_ID_BYTES = 4
_FALLBACK_COST = 1e18


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)``, append ``eos_id`` and split every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` and ``length`` in tokens, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece with only the EOS
    id. Every row is tokenized, including duplicates and null ids; other columns are ignored. The
    tokenizer file is read on the driver, so executors do not need a copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers cache broadcast values across tasks, so each builds its tokenizer only once.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")
    max_piece_bytes = capacity * _ID_BYTES

    def tokenize_partition(batches):
        worker_cache = tokenizer_broadcast.value
        if "tokenizer" not in worker_cache:
            worker_cache["tokenizer"] = BatchTokenizer(worker_cache["definition"])
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_slices(batch["text"], BATCH_BYTES):
                pieces = []
                for tokens, doc_id in zip(
                    worker_cache["tokenizer"].encode(texts), doc_ids
                ):
                    ids = tokens.astype("<u4").tobytes() + eos_bytes
                    starts = range(0, len(ids), max_piece_bytes)
                    pieces += [
                        (
                            doc_id,
                            start // max_piece_bytes,
                            ids[start : start + max_piece_bytes],
                        )
                        for start in starts
                    ]
                yield list(zip(*pieces))

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    return map_partitions(
        texts, "doc_id bigint, piece int, ids binary", tokenize_partition
    ).withColumns(
        {
            "start": F.col("piece").cast("bigint") * capacity,
            "length": F.expr(f"octet_length(ids) div {_ID_BYTES}"),
        }
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return the bin and offset of each.

    Each item is placed to minimize the sum of n(g)^2, where n(g) is the number of open bins with
    gap (remaining capacity) g. This keeps gap sizes diverse, so later items often fit exactly.
    Ties go to the smallest gap; a new bin has the largest. Once the bin count reaches the lower
    bound for the total length, the gaps add up to enough for all remaining items, so a new bin is
    opened only for an item that fits in no open bin.
    """
    # Change in the sum of squares when n(g) is decremented or incremented, indexed by gap.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    open_bins: dict[int, list[int]] = defaultdict(list)
    new_bin_ids = itertools.count()
    min_bins = math.ceil(lengths.sum() / capacity)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            np.argmin(remove_cost[length:] + add_cost[: capacity + 1 - length])
        )
        gap = new_gap + length
        bin_id = next(new_bin_ids) if gap == capacity else open_bins[gap].pop()
        bins[i], offsets[i] = bin_id, capacity - gap
        if bin_id == min_bins - 1:
            remove_cost[capacity] = _FALLBACK_COST
        if new_gap:
            open_bins[new_gap].append(bin_id)
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(open_bins[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * count if count else np.inf
            ), 1 + 2 * count
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, pieces_per_shard: int = 25_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length)``.

    The pieces are materialized, hash-partitioned into shards of about ``pieces_per_shard`` and
    packed per shard, longest first, with ties broken by ``doc_id`` and ``piece``. Shards have the
    same length distribution, so sharding costs about one partially filled sequence per shard.
    Duplicate rows are packed like any others. Other columns are carried through the shuffle, so
    drop wide ones that are not needed. Lengths must be between 1 and ``capacity``, inclusive.
    """
    register_pickle_by_value()
    shard_col = temp_column_name()
    # Shard on a unique row id to avoid skew from heavily duplicated or null document ids.
    hashed = pieces.drop("sequence_id", "offset").withColumn(
        shard_col, F.xxhash64(F.monotonically_increasing_id())
    )
    materialized = store(hashed, "pieces")
    num_shards = max(1, math.ceil(materialized.count() / pieces_per_shard))

    def pack_shard(table):
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        table = table.sort_by(sort_keys)
        lengths = table["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"lengths must be from 1 to {capacity}")
        bins, offsets = pack_by_sum_of_squares(lengths, capacity)
        sequence_ids = pa.array(bins * num_shards + table[shard_col][0].as_py())
        packed = table.drop_columns(shard_col).append_column(
            "sequence_id", sequence_ids
        )
        return packed.append_column("offset", pa.array(offsets))

    schema = (
        materialized.drop(shard_col)
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded = materialized.withColumn(shard_col, F.pmod(shard_col, F.lit(num_shards)))
    return sharded.groupBy(shard_col).applyInArrow(pack_shard, schema)


def pack_with_ids(pieces: DataFrame, capacity: int) -> DataFrame:
    """Like ``pack``, for pieces with wide columns such as ``ids``.

    Only keys and lengths are sharded, and the sequence assignments are joined back to the
    materialized pieces, so no task holds the tokens of a whole shard.
    """
    row_id_col = temp_column_name()
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    materialized = store(indexed, "tokens")
    packed = pack(
        materialized.select(row_id_col, "doc_id", "piece", "length"), capacity
    )
    assignments = store(packed.select(row_id_col, "sequence_id", "offset"), "places")
    return materialized.join(broadcast_if_small(assignments), row_id_col).drop(
        row_id_col
    )


def to_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
