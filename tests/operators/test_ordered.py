import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from millrace.operators import ordered
from millrace.session import temporary_settings
from millrace.storage import store
from tests.support import executed_plans, create_df, get_physical_plan, rows


def drop_nulls(values):
    return [value for value in values if value is not None]


# Each operator is paired with a reference function over a key's values up to the current row.
OPERATORS = {
    "sum": (
        ordered.running_sum,
        lambda values: sum(drop_nulls(values)) if drop_nulls(values) else None,
    ),
    "max": (ordered.running_max, lambda values: max(drop_nulls(values), default=None)),
    "last known": (ordered.last_known, lambda values: [None, *drop_nulls(values)][-1]),
    "previous": (ordered.previous_value, lambda values: [None, *values][-2]),
}


@pytest.fixture(scope="module")
def events():
    """Return events with two hot keys (one null), rare keys, timestamp ties and long runs of nulls."""
    rng = random.Random(3)
    start = datetime(2024, 10, 25)
    return [
        (
            number,
            rng.choice(["busy", "busy", None, f"quiet {rng.randrange(200)}"]),
            start + timedelta(microseconds=number // 7),
            (
                rng.randrange(-50, 50)
                if number // 400 % 3 and rng.random() < 0.7
                else None
            ),
        )
        for number in range(3000)
    ]


@pytest.fixture(scope="module")
def table(spark, events):
    shuffled = random.Random(4).sample(events, len(events))
    return store(
        create_df(
            spark, "number int, key string, time timestamp, value bigint", shuffled
        )
    )


def compute_expected_running_values(events, reference_fn):
    values_by_key = defaultdict(list)
    for number, key, _, value in events:
        values_by_key[key].append(value)
        yield number, reference_fn(values_by_key[key])


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("cut", [False, True])
def test_running_values_match_reference(request, events, table, name, cut):
    if cut:
        request.getfixturevalue("as_if_large")
    operator, reference_fn = OPERATORS[name]
    result_df = operator(table, ["key"], ["time", "number"], result="value")
    assert result_df.columns == [*table.columns, "result"]
    assert ("_range" in get_physical_plan(result_df)) == cut
    assert rows(result_df, "number", "result") == list(
        compute_expected_running_values(events, reference_fn)
    )


def test_chained_previous_value_crosses_range_boundaries(events, table, as_if_large):
    lagged_df = ordered.previous_value(
        table, ["key"], ["number"], last="number", result="value"
    )
    result_df = ordered.previous_value(lagged_df, ["key"], ["number"], result="result")
    expected = compute_expected_running_values(
        events, lambda values: [None, None, *values][-3]
    )
    assert rows(result_df, "number", "result") == list(expected)


def test_range_boundaries_are_computed_in_one_query(spark, table, as_if_large):
    with executed_plans(spark) as plans:
        numbered_df = ordered.running_count(table, ["key"], ["number"], "n")
    assert "_range" in get_physical_plan(numbered_df)
    assert len(plans) == 1 and "TakeOrderedAndProject" in plans[0]


@pytest.mark.parametrize("size", [0, 20])
def test_small_input_is_not_split_into_ranges(table, as_if_large, size):
    small_df = table.filter(f"number < {size}").selectExpr(
        "string(NULL) AS key", "number"
    )
    numbered_df = ordered.running_count(small_df, ["key"], ["number"], "n")
    assert "_range" not in get_physical_plan(numbered_df)
    assert rows(numbered_df, "number", "n") == [
        (number, number + 1) for number in range(size)
    ]


def test_single_hot_key_is_distributed_across_partitions(spark, as_if_large):
    single_key_df = spark.range(400_000).selectExpr("0 AS key", "id")
    numbered_df = ordered.running_count(single_key_df, ["key"], ["id"], "n").filter(
        "n = id + 1"
    )
    # AQE would otherwise coalesce this small shuffle back into a single partition.
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids_df = numbered_df.selectExpr("spark_partition_id() AS task")
        partition_sizes = [
            size for _, size in rows(partition_ids_df.groupBy("task").count())
        ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 400_000 / 3
