"""Compare every job that has a SQL equivalent with DuckDB's result on the test tables."""

import re
from bisect import bisect_left, bisect_right

import pytest

from millrace.plans.cdc.expected_sql import CAPTURE_DELAYS
from millrace.plans.fleet.expected_sql import LEGACY_POSITIONS_WITHOUT_PARTITION
from millrace.plans.lake.expected_sql import TOP_UNSHIPPED_ORDERS
from millrace.plans.wiki.expected_sql import EXACT_DISTINCT_EDITORS
from tests.plans.expectations import EXPECTED_SQL, JOBS
from tests.support import (
    assert_tables_equal,
    to_row_multiset,
    executed_plans,
    get_main_tables_dir,
    get_dirty_tables_dir,
    query_duckdb,
    rows,
)

# Jobs that use range splitting or salted joins on large inputs.
SKEW_AWARE_JOBS = [
    "arrival_alerts",
    "cdc_person_address_view",
    "driver_as_of_stream",
    "driver_safety_scorecard",
    "geofence_transitions",
    "hourly_count_changelog",
    "hourly_counts_with_grace",
    "problematic_driving_with_driver",
    "recording_rebase_gaps",
    "sensor_month_buckets",
    "shipment_arrival_end_to_end",
    "social_follow_match",
    "topic_time_slice",
]


@pytest.fixture(scope="module")
def data():
    return get_main_tables_dir()


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_job_matches_sql_without_row_udfs_or_cartesian_joins(spark, data, name):
    expected = query_duckdb(data, EXPECTED_SQL[name])
    assert expected.num_rows > 0
    with executed_plans(spark) as plans:
        assert_tables_equal(JOBS[name](spark, data), expected)
    assert plans and not re.search(
        "BatchEvalPython|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_job_matches_sql_on_large_input_code_paths(spark, as_if_large, name):
    data_dir = get_dirty_tables_dir()
    assert_tables_equal(
        JOBS[name](spark, data_dir), query_duckdb(data_dir, EXPECTED_SQL[name])
    )


def test_legacy_positions_keep_each_truck_in_one_partition(spark, data):
    result_df = JOBS["legacy_positions_to_json"](spark, data)
    assert_tables_equal(
        result_df.drop("out_partition"),
        query_duckdb(data, LEGACY_POSITIONS_WITHOUT_PARTITION),
    )
    key_partitions = set(
        rows(result_df.filter("msg_key IS NOT NULL"), "msg_key", "out_partition")
    )
    assert len(key_partitions) == len(dict(key_partitions))
    assert 1 < len(set(dict(key_partitions).values())) and set(
        dict(key_partitions).values()
    ) <= set(range(8))


def test_top_orders_use_application_id_as_node_id(spark, data):
    result_df = JOBS["shipping_priority_top10"](spark, data)
    assert_tables_equal(
        result_df.drop("node_id"), query_duckdb(data, TOP_UNSHIPPED_ORDERS)
    )
    assert set(rows(result_df, "node_id")) == {(spark.sparkContext.applicationId,)}


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data):
    daily_delays = query_duckdb(data, CAPTURE_DELAYS).to_pylist()
    delays_by_topic_day = {
        (day["topic"], day["commit_day"]): day["delays"] for day in daily_delays
    }
    actual = rows(JOBS["cdc_capture_delay_percentiles"](spark, data))
    assert [row[:2] for row in actual] == sorted(delays_by_topic_day)
    for topic, day, n, *percentiles, max_delay in actual:
        delays = delays_by_topic_day[topic, day]
        assert (n, max_delay) == (len(delays), delays[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(abs(rank - quantile * n) <= 1 + 0.005 * n for rank in ranks)


def test_distinct_editor_estimates_are_within_five_percent(spark, data):
    expected = sorted(to_row_multiset(query_duckdb(data, EXACT_DISTINCT_EDITORS)))
    actual = rows(JOBS["wiki_distinct_editors"](spark, data))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)
