"""Enrich events from lookup tables using skew-resistant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql import identifier, is_in, struct
from millrace.operators.ordered import last_known
from millrace.operators.projection import extend, project
from millrace.operators.sizing import can_broadcast, get_shuffle_partitions
from millrace.storage import store

# With this many keys salted, no unsalted key holds over 1/256 of the rows; adaptive query
# execution (AQE) handles any remaining skew.
MAX_SALTED_KEYS = 256
_SAMPLE_FRACTION = 0.01
# Salt buckets are hash partitioned, so the load is balanced only with many buckets per task.
_SALT_BUCKETS_PER_TASK = 64


def prepare_lookup_table(table: DataFrame) -> DataFrame:
    """Prepare a derived table for ``enrich``.

    The table is materialized unless its inputs are already small enough to broadcast, so that its
    actual size determines the join strategy and a stream does not recompute it every micro-batch.
    """
    return table if can_broadcast(table) else store(table, "lookup")


def enrich(
    events: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join events to a lookup table with one row per key, using a left, inner or right join.

    A side within the cluster's broadcast threshold is broadcast. Otherwise both are shuffled, with
    hot keys salted across many tasks. Streams cannot be sampled for hot keys, so they rely on AQE
    to split the skewed partitions of each micro-batch.
    """
    on = list(on)
    if how != "right" and can_broadcast(table):
        return events.join(F.broadcast(table), on, how)
    if events.isStreaming:
        return events.join(table, on, how)
    if can_broadcast(events):
        if how == "left":
            return events.join(
                table.join(F.broadcast(events), on, "left_semi"), on, how
            )
        return F.broadcast(events).join(table, on, how)
    if how == "right":
        unmatched = table.join(events.select(*on).distinct(), on, "left_anti")
        matched = _salted_join(events, table, on, "inner")
        return matched.unionByName(unmatched, allowMissingColumns=True)
    return _salted_join(events, table, on, how)


def _salted_join(
    events: DataFrame, table: DataFrame, on: list[str], how: str
) -> DataFrame:
    # Hash the join keys as strings so both sides match even if their key types differ.
    key_hash = f"xxhash64({', '.join(f'string({column})' for column in on)})"
    salt_counts = _estimate_hot_key_salts(events, key_hash)
    if not salt_counts:
        return events.join(table, on, how)
    map_entries = ", ".join(
        f"{key}L, {n_salts}" for key, n_salts in salt_counts.items()
    )
    n_salts = f"if({is_in(key_hash, salt_counts)}, map({map_entries})[{key_hash}], 1)"
    salted = extend(events, _salt=f"pmod({_row_hash(events)}, {n_salts})")
    replicated = extend(table, _salt=f"explode(sequence(0, {n_salts} - 1))")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _estimate_hot_key_salts(events: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the salt bucket count per hot key hash, proportional to its sampled frequency."""
    sample = project(events, key_hash=key_hash).sample(
        fraction=_SAMPLE_FRACTION, seed=1
    )
    # The rollup's grand total sorts first and has a null hash.
    ranked = sample.rollup("key_hash").count().orderBy(F.desc("count"))
    counts = dict(ranked.take(MAX_SALTED_KEYS + 1))
    n_sampled = counts.pop(None, 0)
    n_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(events)
    salt_counts = {key: n_buckets * count // n_sampled for key, count in counts.items()}
    return {key: n_salts for key, n_salts in salt_counts.items() if n_salts > 1}


def _row_hash(df: DataFrame) -> str:
    """Build a row hash expression that, unlike a random value, is deterministic across retries."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return f"hash({', '.join(map(identifier, hashable_cols))})"


def enrich_as_of(
    events: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    *,
    event_time: str,
    version_time: str,
    version_order: Sequence[str],
    value: str,
) -> DataFrame:
    """Add ``value`` from the latest version at or before each event's time (an as-of join).

    Timestamp ties resolve to the last version in ``version_order``. A version with a null value is
    a delete. Events and versions are unioned into one timeline per key, so the cost scales with
    the sum of their row counts, whereas a range join would scale with the product.
    """
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in on)
    changes = project(
        versions.filter(f"{has_key} AND {version_time} IS NOT NULL"),
        *on,
        _time=version_time,
        _is_event="false",
        _version_order=struct(*version_order),
        _version=struct(value),
    )
    tagged_events = extend(
        events, _time=event_time, _is_event="true", _tie=_row_hash(events)
    )
    timeline = tagged_events.unionByName(changes, allowMissingColumns=True)
    order_by = ["_time", "_is_event", "_version_order", "_tie"]
    enriched = last_known(timeline, on, order_by, _version="_version").filter(
        "_is_event"
    )
    return project(enriched, *map(identifier, events.columns), f"_version.{value}")
