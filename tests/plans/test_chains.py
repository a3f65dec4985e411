"""Tests for multi-stage jobs and jobs that consume another job's output."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from millrace import Workspace
from millrace.plans.fleet import expected_sql as fleet_sql
from millrace.plans.fleet.chain import read_refined_stream
from millrace.plans.fleet.model import REFINED_TOPIC, TRACKING_FIELDS, TRACKING_FORMAT
from millrace.plans.fleet.pulls import WindowTables
from millrace.session import temporary_settings
from tests.plans.expectations import JOBS
from tests.support import (
    assert_tables_equal,
    parse_sse_events,
    executed_plans,
    sort_nulls_first,
    append_input_file,
    query_duckdb,
    rows,
    tables,
    write_table,
)

START = datetime(2024, 10, 25)


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Run the topic chain and return its workspace, result and decoded refined topic."""
    workspace = Workspace(str(tmp_path_factory.mktemp("chain")))
    result_df = JOBS["fleet_topic_chain"](spark, tables("sf0.01"), workspace)
    refined_df = result_df.filter(f"topic = '{REFINED_TOPIC}'").selectExpr(
        "*", "unhex(value_hex) msg_value"
    )
    return workspace, result_df, TRACKING_FORMAT.decode(refined_df)


def test_chain_preserves_all_records_in_arrival_order(chain):
    _, result_df, refined_df = chain
    assert_tables_equal(
        refined_df.select(*TRACKING_FIELDS),
        query_duckdb(tables("sf0.01"), fleet_sql.TRACKING_REFINE),
    )
    preserved_columns = (
        "origin",
        "partition_no",
        "log_offset",
        "record_ts",
        "msg_key",
        "value_hex",
    )
    unsafe_rows = rows(
        result_df.filter("topic = 'problematic_driving'"), *preserved_columns
    )
    assert unsafe_rows == rows(
        refined_df.filter("event_type != 'Normal'"), *preserved_columns
    )
    assert max(Counter(rows(refined_df, "partition_no", "log_offset")).values()) == 1

    records_by_key = defaultdict(list)
    keyed_df = refined_df.filter("msg_key IS NOT NULL")
    columns = "msg_key", "log_offset", "key_seq", "partition_no", "record_ts", "origin"
    for key, _, key_seq, partition, record_ts, origin in rows(keyed_df, *columns):
        file_path, _, position = origin.rpartition(":")
        records_by_key[key].append((record_ts, file_path, int(position), partition))
        assert (
            key_seq == len(records_by_key[key])
            and partition == records_by_key[key][0][-1]
        )
    assert all(records == sorted(records) for records in records_by_key.values())


@pytest.fixture(scope="module")
def odd_chain(spark, tmp_path_factory):
    """Return the chain's result and executed plans for null, duplicate and malformed input."""
    # Synthetic test data.
    speeding = '{"truckId": 7, "eventType": "Overspeed", "latitude": 1.5}'
    others = [
        '{"truckId": 7, "eventType": "Normal"}',
        '{"truckId": 7}',
        '{"eventType": ""}',
    ]
    messages = [
        {
            "message_id": i,
            "received_at": START,
            "topic": "truck/7/position",
            "payload": payload,
        }
        for i, payload in enumerate([speeding, *others, speeding, None, "", "{"])
    ]
    data_dir = tmp_path_factory.mktemp("odd_chain")
    write_table(data_dir, "device_messages", messages)
    write_table(data_dir, "landed_files", [])
    with executed_plans(spark) as plans:
        result_df = JOBS["fleet_topic_chain"](spark, str(data_dir))
    return result_df, plans


def test_chain_keeps_duplicates_and_records_with_null_key_or_type(odd_chain):
    result_df, _ = odd_chain
    assert rows(result_df, "topic", "origin", "key_seq") == [
        *(("problematic_driving", *record) for record in zip("034", [1, None, 2])),
        *((REFINED_TOPIC, *record) for record in zip("01234", [1, 2, 3, None, 4])),
    ]


def test_second_stage_decodes_only_event_type(odd_chain):
    _, plans = odd_chain
    [filter_plan] = [plan for plan in plans if "Normal" in plan]
    assert {name for name in TRACKING_FIELDS if f" AS {name}#" in filter_plan} <= {
        "event_type"
    }


def test_first_stage_caches_and_encodes_batch_once(odd_chain):
    _, plans = odd_chain
    assert (
        len(set(re.findall(r"InMemoryRelation\s+Arguments: \[(\w+)", "".join(plans))))
        == 1
    )
    assert sum("doubleToRawLongBits" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    "name",
    ["geofence_status_stream", "driver_as_of_stream", "hourly_counts_with_grace"],
)
def test_downstream_jobs_consume_refined_topic(spark, tmp_path, chain, name):
    workspace, _, refined_df = chain
    append_input_file(tmp_path, "vehicle_tracking", refined_df.toArrow(), 0)
    append_input_file(
        tmp_path,
        "driver_changes",
        query_duckdb(tables("sf0.01"), "FROM driver_changes"),
        0,
    )
    geofence = {
        "op": "c",
        "target_wkt": "POLYGON ((-180 38, 0 38, 0 90, -180 90, -180 38))",
    }
    vehicle_ids = rows(refined_df.select("vehicle_id").dropna().distinct())
    shipments = [
        dict(geofence, log_pos=v, shipment_id=v, vehicle_id=v) for (v,) in vehicle_ids
    ]
    write_table(tmp_path, "shipment_changes", shipments)
    drivers_df = spark.read.parquet(f"{tmp_path}/driver_changes.parquet")
    inputs = {
        "vehicle_tracking": read_refined_stream(spark, workspace),
        "shipment_changes": spark.read.parquet(f"{tmp_path}/shipment_changes.parquet"),
        "driver_changes": spark.readStream.load(
            f"{tmp_path}/driver_changes.parquet", schema=drivers_df.schema
        ),
    }
    expected = query_duckdb(tmp_path, getattr(fleet_sql, name.upper()))
    assert expected.num_rows > 0
    assert_tables_equal(JOBS[name](spark, inputs, workspace), expected)


def test_wiki_captures_are_parsed_into_frames_and_aggregated(spark):
    data_dir = tables("sf0.01")
    captures = query_duckdb(
        data_dir, "FROM wiki_captures ORDER BY capture_id"
    ).to_pylist()
    frames = [
        (c["capture_id"], *event)
        for c in captures
        for event in parse_sse_events(c["capture_bytes"])
    ]
    assert rows(JOBS["wiki_frames_from_captures"](spark, data_dir)) == frames

    def get_field(value, expected_type, *path):
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) is expected_type else None

    totals = defaultdict(lambda: [0] * 5)
    for *_, event_name, event_data in frames:
        try:
            change = json.loads(event_data)
        except ValueError:
            continue
        if event_name == "message" and isinstance(change, dict):
            seconds = get_field(change, int, "timestamp")
            is_bot = get_field(change, bool, "bot")
            hour = (
                None
                if seconds is None
                else datetime(1970, 1, 1) + timedelta(hours=seconds // 3600)
            )
            metrics = totals[get_field(change, str, "meta", "domain"), hour]
            metrics[0] += 1
            old_len, new_len = (
                get_field(change, int, "length", key) for key in ("old", "new")
            )
            if None not in (is_bot, old_len, new_len):
                metrics[2 - is_bot] += 1
                metrics[4 - is_bot] += new_len - old_len
    expected = sort_nulls_first(
        (*group_key, *metrics) for group_key, metrics in totals.items()
    )
    assert rows(JOBS["wiki_changes_end_to_end"](spark, data_dir)) == expected


def test_arrival_alerts_reflect_shipment_inserts_updates_and_deletes(spark, tmp_path):
    def make_change(minute, op, shipment_id, vehicle_id=None, west=None):
        target_wkt = (
            west and f"POLYGON (({west} 0, {west + 2} 0, {west + 2} 2, {west} 2))"
        )
        update_ts = None if op == "d" else START + timedelta(minutes=minute)
        fields = {
            "shipment_id": shipment_id,
            "vehicle_id": vehicle_id,
            "target_wkt": target_wkt,
        }
        return dict(fields, log_pos=minute, op=op, update_ts=update_ts)

    def make_position(minute, longitude):
        fields = {
            "vehicle_id": 5,
            "latitude": 1.0,
            "longitude": longitude,
            "partition_no": 0,
        }
        return dict(
            fields, log_offset=minute, record_ts=START + timedelta(minutes=minute)
        )

    first_change = make_change(1, "c", 10, 5, 10)
    batches = [
        (
            [
                first_change,
                make_change(2, "c", 20, 5, 20),
                make_change(3, "c", 30, 5, 30),
            ],
            {0: 0, 4: 11, 5: 21, 6: 11},
        ),
        ([make_change(8, "u", 10, 6, 10)], {7: 21, 8: 21}),
        # The first change is redelivered. The delete has no timestamp, so it applies from minute 8.
        ([first_change, make_change(9, "d", 20)], {10: 21, 11: 11, 12: 31}),
    ]
    for part, (changes, route) in enumerate(batches):
        write_table(tmp_path, "shipment_changes", changes, part)
        write_table(
            tmp_path,
            "vehicle_tracking",
            [make_position(*point) for point in route.items()],
            part,
        )
        alerts_df = JOBS["shipment_arrival_end_to_end"](
            spark, str(tmp_path), Workspace(str(tmp_path))
        )
    assert rows(alerts_df, "log_offset", "shipment_id") == [(6, 10), (8, 20), (12, 30)]


@pytest.fixture(scope="module")
def odd_arrivals(spark, tmp_path_factory):
    """Return alerts and executed plans for null, empty and duplicate rows (auto-broadcast off)."""
    square_wkt = "POLYGON ((10 0, 12 0, 12 2, 10 2))"
    shipments = [
        (None, square_wkt),
        (5, None),
        (5, ""),
        (5, square_wkt),
        (6, square_wkt),
    ]
    changes = [
        {
            "log_pos": i,
            "op": "c",
            "shipment_id": i,
            "vehicle_id": vehicle_id,
            "target_wkt": wkt,
        }
        for i, (vehicle_id, wkt) in enumerate(shipments)
    ]
    points = [
        (5, 0),
        (5, None),
        (5, 11),
        (5, 11),
        (None, 0),
        (None, 11),
        (6, 11),
        (7, 0),
        (7, 11),
    ]
    defaults = {"partition_no": 0, "record_ts": START, "latitude": 1.0}
    positions = [
        dict(defaults, log_offset=i, vehicle_id=v, longitude=x)
        for i, (v, x) in enumerate(points)
    ]
    data_dir = tmp_path_factory.mktemp("odd_arrivals")
    write_table(data_dir, "shipment_changes", changes * 2)
    write_table(data_dir, "vehicle_tracking", positions)
    broadcast_disabled = temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, executed_plans(spark) as plans:
        alerts_df = JOBS["shipment_arrival_end_to_end"](spark, str(data_dir))
    return alerts_df, plans


def test_arrival_alerts_ignore_null_empty_and_duplicate_rows(odd_arrivals):
    alerts_df, _ = odd_arrivals
    assert rows(alerts_df, "log_offset", "vehicle_id", "shipment_id") == [(2, 5, 3)]


@pytest.mark.parametrize("table", ["shipments", "assignments", "fences/arrived"])
def test_arrival_job_writes_changes_and_geofences_from_cache(odd_arrivals, table):
    _, plans = odd_arrivals
    [write_plan] = [plan for plan in plans if f"/{table}/_draft" in plan]
    plan_above_cache, cache_node, _ = write_plan.partition("InMemoryRelation")
    assert cache_node and "HashAggregate" not in plan_above_cache


def test_geofence_timeline_reuses_exchange(odd_arrivals):
    _, plans = odd_arrivals
    assert any("ReusedExchange" in plan for plan in plans if "stretch#" in plan)


def test_pull_query_applies_filters_and_reads_only_stored_counts(spark, folder):
    all_counts_df = JOBS["window_tables_pull"](
        spark, tables("sf0.001"), Workspace(folder.path), pull_times=[]
    )
    result_df = WindowTables(folder / "window_tables_pull").pull(
        "Overspeed", START, datetime(2024, 10, 26)
    )
    predicate = (
        "event_type = 'Overspeed' AND date(timestamp_millis(win_start)) = '2024-10-25'"
    )
    assert (
        rows(result_df) == rows(all_counts_df.filter(predicate).drop("pull_no")) != []
    )
    assert all(folder.path in path for path in result_df.inputFiles())


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    contents = {
        "airports/a.csv": "",
        "airports/b.csv": '\r\nsmall,big,real,a.b c,,SMALL\r\n1,1,-0.0,"x,\ny"\n01,2,0,7,,,surplus',
        "airports/c.csv": "other,names\n-3,2147483648,1e3,NA,, 4\n\n,\n",
    }
    files = [
        {"file_path": path, "file_bytes": text.encode()}
        for path, text in contents.items()
    ]
    write_table(tmp_path, "landed_files", files)
    assert rows(JOBS["airports_infer_schema"](spark, str(tmp_path))) == [
        (1, "small", "int", 4, 1, 2, -3, 1),
        (2, "big", "bigint", 4, 1, 3, 1, 2**31),
        (3, "real", "double", 4, 1, 2, 0, 1000),
        (4, "a.b c", "string", 4, 1, 3, None, None),
        (5, "_5", "string", 4, 4, 0, None, None),
        (6, "SMALL_6", "string", 4, 3, 1, None, None),
    ]
    assert rows(spark.sql("SELECT sum(small) FROM landed_airports")) == [(-1,)]
    assert (
        rows(JOBS["airports_infer_schema"](spark, str(tmp_path), glob="none/*")) == []
    )
