import random

import pytest

from millrace.operators.joins import enrich, enrich_as_of, prepare_lookup_table
from millrace.operators.sizing import can_broadcast
from millrace.session import temporary_settings
from millrace.storage import store
from tests.support import create_df, get_physical_plan, rows


def make_skewed_events(spark, n):
    key = "CASE pmod(id, 6) WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 7 ELSE pmod(id, 1000) END"
    return spark.range(n).selectExpr("id", f"{key} AS key")


def names(spark):
    return spark.range(0, 1500, 7).selectExpr(
        "int(id) AS key", "concat('name ', id) AS name"
    )


def test_small_lookup_table_is_broadcast(spark):
    joined_df = enrich(
        make_skewed_events(spark, 100), prepare_lookup_table(names(spark)), ["key"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert "hashpartitioning" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "right"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    events_df = make_skewed_events(spark, 6000)
    lookup_df = names(spark)
    joined_df = enrich(events_df, prepare_lookup_table(lookup_df), ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(events_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["left", "inner", "right"])
def test_small_event_side_is_broadcast_when_lookup_is_large(spark, how):
    events_df = make_skewed_events(spark, 20)
    lookup_df = store(names(spark))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = enrich(events_df, lookup_df, ["key"], how)
        assert "BroadcastHashJoin" in get_physical_plan(
            joined_df
        ) and not can_broadcast(lookup_df)
    assert rows(joined_df) == rows(events_df.join(lookup_df, "key", how))


def test_salting_balances_hot_and_null_keys_across_partitions(spark, as_if_large):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = enrich(make_skewed_events(spark, 120_000), names(spark), ["key"])
        partition_sizes = rows(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    assert max(size for _, size in partition_sizes) < 1.25 * 120_000 / 8


@pytest.mark.parametrize("large", [False, True])
def test_as_of_join_matches_brute_force(request, spark, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)

    def sample_key_and_time():
        return rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(30)])

    events = [(number, *sample_key_and_time()) for number in range(500)] + [
        (500, 1, 5)
    ] * 200
    versions = [
        (seq, *sample_key_and_time(), rng.choice([None, f"v{seq}"]))
        for seq in range(80)
    ]

    def get_state_as_of(key, time):
        candidates = [
            (valid_from, seq, state)
            for seq, version_key, valid_from, state in versions
            if None not in (key, time, valid_from)
            and version_key == key
            and valid_from <= time
        ]
        return max(candidates)[2] if candidates else None

    joined_df = enrich_as_of(
        create_df(spark, "number int, key int, time int", events),
        create_df(spark, "seq int, key int, since int, state string", versions),
        ["key"],
        event_time="time",
        version_time="since",
        version_order=["seq"],
        value="state",
    )
    assert rows(joined_df) == [
        (*event, get_state_as_of(*event[1:])) for event in events
    ]
