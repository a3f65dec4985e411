"""Tests for physical plan properties that cannot be verified from results on small tables."""

import inspect
import re

import pytest

from millrace.session import temporary_settings
from millrace.sources.tables import read_raw_table
from tests.plans.expectations import JOBS
from tests.support import get_physical_plan, tables

JOBS_WITHOUT_WORKSPACE = [
    name
    for name, job in JOBS.items()
    if "workspace" not in inspect.signature(job).parameters
]


def get_job_plan(spark, name):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return get_physical_plan(JOBS[name](spark, tables("sf0.001")))


@pytest.mark.parametrize("name", JOBS_WITHOUT_WORKSPACE)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, name):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_job_plan(spark, name)
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("vehicle_history_lookup", "EqualTo(vehicle_id,60)", None),
        ("hourly_counts_local_report", "GreaterThan(win_start,", "vehicle_tracking"),
        ("hourly_count_changelog", "Not(EqualTo(event_type,Normal))", "vehicle_id"),
        ("topic_balance_sum", "EqualTo(topic,accounts)", "headers"),
        (
            "recording_rebase_gaps",
            "StringStartsWith(file_path,recordings/gaps_)",
            "modified_at",
        ),
        ("shipping_priority_top10", "GreaterThan(l_shipdate,", "l_tax"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, name, pushed, unread):
    plan = get_job_plan(spark, name)
    assert pushed in plan
    assert unread is None or unread not in plan


def test_raw_table_is_repartitioned_only_with_too_few_row_groups(spark, tmp_path):
    def is_shuffled(data_dir):
        return "Exchange" in get_physical_plan(
            read_raw_table(spark, data_dir, "social_feed")
        )

    parallelism = spark.sparkContext.defaultParallelism
    assert is_shuffled(tables("sf0.1")) == (parallelism > 1)
    feed_df = spark.read.parquet(f"{tables('sf0.1')}/social_feed.parquet")
    feed_df.repartition(parallelism).write.parquet(f"{tmp_path}/social_feed.parquet")
    assert not is_shuffled(str(tmp_path))
