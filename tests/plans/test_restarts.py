"""Tests that stored results are unaffected by batch boundaries, restarts and replayed batches."""

from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace import Workspace
from millrace.sources.tables import SCHEMAS
from millrace.storage import StagedOutput
from tests.plans.expectations import EXPECTED_SQL, JOBS
from tests.support import (
    assert_tables_equal,
    delete_last_commits,
    append_input_file,
    query_duckdb,
    tables,
)

# Jobs covering each type of output or state storage, mapped to their incremental input tables.
INCREMENTAL_TABLES_BY_JOB = {
    "fleet_safety_end_to_end": ["device_messages", "landed_files"],
    "tracking_refine": ["device_messages", "landed_files"],
    "vehicle_latest_state": ["vehicle_tracking"],
    "vehicle_kv_hashes": ["vehicle_tracking"],
    "tracking_hourly_archive": ["vehicle_tracking"],
    "driver_current_table": ["driver_changes"],
    "driver_as_of_stream": ["vehicle_tracking"],
    "event_type_hopping_counts": ["vehicle_tracking"],
    "hourly_counts_with_grace": ["vehicle_tracking"],
    "hourly_pie_tiles": ["vehicle_tracking"],
    "shipments_by_vehicle": ["shipment_changes"],
    "geofence_status_stream": ["vehicle_tracking"],
    "arrival_alerts": ["vehicle_tracking"],
    "dangerous_driving_20s_counts": ["topic_records"],
    "cdc_person_replica": ["cdc_events"],
    "outbox_route": ["outbox_events"],
    "outbox_from_changes": ["cdc_events"],
    "social_post_documents": ["social_feed"],
    "wiki_repeat_editors": ["wiki_frames"],
    "wiki_distinct_editors": ["wiki_frames"],
    "sensor_timeseries_points": ["device_messages"],
    "sensor_month_buckets": ["topic_records"],
    "spool_csv_ingest": ["landed_files"],
    "flight_route_counts": ["landed_files"],
    "topic_compact": ["topic_records"],
    "topic_partition_archive": ["topic_records"],
    "person_table_history": ["person_loads"],
    "planes_by_year": ["landed_files"],
    "wiki_changes_end_to_end": ["wiki_captures"],
}

DUAL_SINK_JOBS = [
    "arrival_alerts",
    "dangerous_driving_20s_counts",
    "hourly_pie_tiles",
    "shipments_by_vehicle",
]


def split_into_thirds(table):
    if "log_offset" in table.column_names:
        table = table.sort_by(
            [("log_offset", "ascending"), ("partition_no", "ascending")]
        )
    part_size = table.num_rows // 3 + 1
    return [table.slice(part * part_size, part_size) for part in range(3)]


def prepare_restart(spark, tmp_path, name):
    """Run a job on a third of its incremental input, add the rest and return a rerun callable."""
    source_dir = Path(tables("sf0.001"))
    data_dir = tmp_path / "data"
    parts = {
        table: split_into_thirds(pq.read_table(source_dir / f"{table}.parquet"))
        for table in SCHEMAS
    }
    deferred_parts = [
        (table, part) for table in INCREMENTAL_TABLES_BY_JOB[name] for part in (1, 2)
    ]
    for table in SCHEMAS:
        for part in range(3):
            if (table, part) not in deferred_parts:
                append_input_file(data_dir, table, parts[table][part], part)
    workspace = Workspace(str(tmp_path / "work"), max_files_per_batch=1)
    run_job = partial(JOBS[name], spark, str(data_dir), workspace)
    run_job()
    for table, part in deferred_parts:
        append_input_file(data_dir, table, parts[table][part], part)
    return run_job


def assert_matches_single_batch(spark, name, result_df):
    source_dir = tables("sf0.001")
    if name in EXPECTED_SQL:
        assert_tables_equal(result_df, query_duckdb(source_dir, EXPECTED_SQL[name]))
    else:
        assert_tables_equal(result_df, JOBS[name](spark, source_dir).toArrow())


@pytest.mark.parametrize("name", INCREMENTAL_TABLES_BY_JOB)
def test_job_recovers_from_crash_before_commit(spark, tmp_path, name):
    run_job = prepare_restart(spark, tmp_path, name)
    delete_last_commits(tmp_path / "work")
    assert_matches_single_batch(spark, name, run_job())


@pytest.mark.parametrize("name", DUAL_SINK_JOBS)
def test_job_recovers_from_crash_between_sink_writes(
    spark, tmp_path, monkeypatch, name
):
    run_job = prepare_restart(spark, tmp_path, name)
    original_publish = StagedOutput.publish_as
    published = []

    def fail_after_first_publish(staged_output, target):
        if published:
            raise OSError("stopped")
        published.append(original_publish(staged_output, target))
        return published[0]

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StagedOutput, "publish_as", fail_after_first_publish)
        run_job()
    assert_matches_single_batch(spark, name, run_job())


@pytest.mark.parametrize(
    "name", ["arrival_alerts", "hourly_counts_with_grace", "stream_preview"]
)
@pytest.mark.parametrize(
    "order", ["record_ts", "partition_no", [("record_ts", "descending")]]
)
def test_backlog_result_is_independent_of_file_layout(spark, tmp_path, name, order):
    source_dir = Path(tables("sf0.01"))
    data_dir = tmp_path / "data"
    append_input_file(
        data_dir,
        "shipment_changes",
        pq.read_table(source_dir / "shipment_changes.parquet"),
        0,
    )
    tracking = pq.read_table(source_dir / "vehicle_tracking.parquet").sort_by(order)
    part_size = len(tracking) // 4 + 1
    for part in range(4):
        append_input_file(
            data_dir,
            "vehicle_tracking",
            tracking.slice(part * part_size, part_size),
            part,
        )
    result_df = JOBS[name](
        spark, str(data_dir), Workspace(str(tmp_path), max_files_per_batch=1)
    )
    assert_tables_equal(result_df, query_duckdb(source_dir, EXPECTED_SQL[name]))


@pytest.mark.parametrize(
    "name", ["fleet_topic_chain", "shipment_arrival_end_to_end", "window_tables_pull"]
)
def test_order_dependent_job_resumes_across_chronological_batches(
    spark, tmp_path, name
):
    source_dir = tables("sf0.001")
    data_dir = tmp_path / "data"
    arrival_time_exprs = {
        "vehicle_tracking": "record_ts",
        "shipment_changes": "coalesce(max(update_ts) OVER (ORDER BY log_pos), '2000-01-01')",
        "device_messages": "received_at",
        "landed_files": "modified_at",
    }
    for part, (start, end) in enumerate(
        pairwise(["-infinity", "2024-10-27", "2024-10-29", "infinity"])
    ):
        for table, time_expr in arrival_time_exprs.items():
            query = (
                f"SELECT * EXCLUDE (t) FROM (SELECT *, {time_expr} AS t FROM {table})"
            )
            append_input_file(
                data_dir,
                table,
                query_duckdb(
                    source_dir, f"{query} WHERE t >= '{start}' AND t < '{end}'"
                ),
                part,
            )
        if part == 2:
            delete_last_commits(tmp_path / "work")
        result_df = JOBS[name](spark, str(data_dir), Workspace(str(tmp_path / "work")))
    assert_matches_single_batch(spark, name, result_df)
