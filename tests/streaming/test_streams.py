import threading
import time
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millrace import Job, Workspace
from millrace.functions.registry import register_functions
from millrace.functions.times import millis
from millrace.operators.joins import enrich, prepare_lookup_table
from millrace.plans.fleet.counts import COUNT_KEY, HOUR, hourly_counts_with_grace
from millrace.plans.fleet.dashboard import arrival_alerts, driver_violation_tiles
from millrace.plans.fleet.driver_sync import DRIVER_FORMAT, sync_drivers
from millrace.plans.fleet.drivers import driver_as_of_stream
from millrace.plans.fleet.end_to_end import fleet_safety_end_to_end
from millrace.plans.fleet.geofences import geofence_fixed_zone
from millrace.plans.fleet.shipments import shipments_by_vehicle
from millrace.plans.fleet.tracking import stream_preview
from millrace.plans.lake.airports import airports_merge
from millrace.plans.topics.logs import live_push_subscription
from millrace.session import temporary_settings
from millrace.sinks.tables import AppendTable
from millrace.sinks.topics import TopicFolder
from millrace.streaming.joins import VersionHistory
from millrace.streaming.live import start_memory_query
from millrace.streaming.windows import counts_with_watermark, materialize
from tests.support import create_df, rows, tables, write_table

START = datetime(2024, 10, 25)
SQUARE = "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "work"), max_files_per_batch=1)


def record(offset, **columns):
    position = {"log_offset": offset, "partition_no": 0}
    return {**position, "record_ts": START + timedelta(minutes=offset), **columns}


def unsafe(offset, **columns):
    return record(offset, event_type="Overspeed", **columns)


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


@contextmanager
def running(spark, job, *arguments, idle=True, **parameters):
    """Run a streaming job in a thread. On exit, drain pending data if ``idle``, then stop it."""
    thread = threading.Thread(target=job, args=(spark, *arguments), kwargs=parameters)
    thread.start()
    try:
        yield
        if idle:
            wait_until(
                lambda: not any(
                    q.status["isDataAvailable"] for q in spark.streams.active
                )
            )
    finally:
        for query in spark.streams.active:
            query.stop()
        thread.join()


def test_as_of_join_uses_driver_at_event_time_and_never_revises_output(
    spark, data, workspace
):
    def make_change(offset, available):
        return record(
            offset, driver_id=11, driver_row=available and {"available": available}
        )

    write_table(data, "driver_changes", [make_change(2, "Y")])
    write_table(
        data, "vehicle_tracking", [unsafe(offset, driver_id=11) for offset in (1, 2)]
    )
    driver_as_of_stream(spark, str(data), workspace)
    write_table(
        data, "driver_changes", [make_change(4, "N"), make_change(6, None)], part=1
    )
    write_table(
        data, "vehicle_tracking", [unsafe(n, driver_id=11) for n in (3, 5, 7)], part=1
    )
    actual = rows(
        driver_as_of_stream(spark, str(data), workspace), "log_offset", "available"
    )
    assert actual == [(1, None), (2, "Y"), (3, "Y"), (5, "N"), (7, None)]


def test_as_of_join_buffers_for_changelog_lag_and_records_late_changes(
    spark, data, workspace
):
    batches = [([1, 12, 20], {0: "A"}), ([40], {5: "B", 11: "C"})]
    for part, (event_offsets, changes) in enumerate(batches):
        write_table(
            data,
            "vehicle_tracking",
            [unsafe(n, driver_id=1) for n in event_offsets],
            part,
        )
        versions = [
            record(n, driver_id=1, driver_row={"available": v})
            for n, v in changes.items()
        ]
        write_table(data, "driver_changes", versions, part)
        result_df = driver_as_of_stream(
            spark, str(data), workspace, lag=timedelta(minutes=10)
        )
    assert rows(result_df, "log_offset", "available") == [
        (1, "A"),
        (12, "C"),
        (20, "C"),
    ]
    late_df = spark.read.parquet(f"{workspace.path}/driver_as_of_stream/late")
    assert rows(late_df, "log_offset") == [(5,)]


def test_version_history_prunes_partitions_by_event_time(spark, folder, tmp_path):
    history = VersionHistory(folder, ["key"], "day", ["day"])

    def enrich_batch(batch_id, event_days, change_days):
        events_df, changes_df = (
            create_df(
                spark,
                "key int, record_ts timestamp, day int",
                [(1, datetime(2024, 10, d), d) for d in days],
            )
            for days in (event_days, change_days)
        )
        return [
            day
            for *_, day in rows(
                history.enrich(events_df.drop("day"), changes_df, batch_id)
            )
        ]

    assert enrich_batch(0, [1], [2, 4, 8]) == [None]
    assert enrich_batch(1, [3, 5, 7, 11], [6, 10]) == [2, 4, 6, 10]
    # Corrupt the version superseded on that day so the read fails unless its partition is pruned.
    [superseded_file] = tmp_path.glob("replaced/*/replaced_on=2024-10-04/*.parquet")
    superseded_file.write_bytes(b"not Parquet")
    assert (
        enrich_batch(2, [7, 9, 12], []) == [6, 8, 10] and enrich_batch(3, [], []) == []
    )


def test_live_sync_enriches_later_events_with_new_drivers(spark, data, tmp_path):
    drivers, poll_row_counts = [], []

    def poll_drivers(poll_time):
        poll_row_counts.append(len(drivers))
        return create_df(spark, DRIVER_FORMAT.columns, drivers)

    def write_event_and_wait(part):
        event = unsafe(part, driver_id=1, record_ts=datetime.now(UTC))
        write_table(data, "vehicle_tracking", [event], part)
        initial_poll_count = len(poll_row_counts)
        wait_until(lambda: len(poll_row_counts) > initial_poll_count + 2)

    write_table(data, "vehicle_tracking", [unsafe(0, driver_id=1)])
    with running(
        spark,
        sync_drivers,
        poll_drivers,
        str(data),
        Workspace(str(tmp_path), "1 second"),
        idle=False,
    ):
        drivers.append((1, "Ann", None, None, None, START))
        wait_until(lambda: 1 in poll_row_counts)
        write_event_and_wait(1)
    enriched_df = spark.read.parquet(f"{tmp_path}/driver_sync/topics")
    assert rows(enriched_df, "log_offset", "msg_value.first_name") == [
        (0, None),
        (1, "Ann"),
    ]


def test_partition_stream_time_persists_and_closes_windows_at_boundary(
    spark, data, workspace
):
    window_close_ms = millis(START + timedelta(hours=25))
    batches = [
        [unsafe(1, event_ms=window_close_ms - 1), unsafe(2, event_ms=millis(START))],
        [unsafe(3, event_ms=window_close_ms)],
        [
            unsafe(4, event_ms=millis(START)),
            unsafe(4, event_ms=millis(START), partition_no=1),
        ],
    ]
    for part, batch in enumerate(batches):
        write_table(data, "vehicle_tracking", batch, part)
        counts_df = hourly_counts_with_grace(spark, str(data), workspace)
    assert rows(
        counts_df.filter(f"win_start = {millis(START)}"), "nof", "n_too_late"
    ) == [(2, 1)]


def test_watermark_drops_events_after_grace_period(spark, data, workspace):
    for part, hours in enumerate([[0], [0, 30], [31], [0, 30]]):
        events = [unsafe(0, record_ts=START + hour * HOUR) for hour in hours]
        write_table(data, "vehicle_tracking", events, part)
    with Job(spark, str(data), workspace, "watermarked") as job:
        stream_df = job.stream("vehicle_tracking")
        counts_df = counts_with_watermark(
            stream_df, "record_ts", ["event_type"], HOUR, 24 * HOUR
        )
        table = materialize(job, counts_df, COUNT_KEY, "counts")
    assert [count for _, count in rows(table.read(), "win_start", "nof")] == [2, 2, 1]


def test_alerts_fire_only_on_geofence_entry_across_batches(spark, data, workspace):
    shipment = {
        "log_pos": 1,
        "op": "c",
        "shipment_id": 1,
        "vehicle_id": 5,
        "target_wkt": SQUARE,
    }
    write_table(data, "shipment_changes", [shipment])
    batches = [{1: 1.0, 2: 9.0}, {3: None, 4: 2.0}, {0: 9.0, 5: 1.0, 6: 9.0, 7: 1.0}]
    for part, batch in enumerate(batches):
        positions = [
            record(n, vehicle_id=5, latitude=1.0, longitude=x) for n, x in batch.items()
        ]
        write_table(data, "vehicle_tracking", positions, part)
        alerts_df = arrival_alerts(spark, str(data), workspace)
    message = "Vehicle 5 is near its destination"
    assert rows(alerts_df, "log_offset", "message") == [(4, message), (7, message)]
    assert rows(
        spark.read.parquet(f"{workspace.path}/arrival_alerts/late"), "log_offset"
    ) == [(0,)]


def test_geofence_status_handles_out_of_order_offsets_and_single_positions(
    spark, data, workspace
):
    for part, batch in enumerate(
        [[(1, 9, 1.0), (1, 2, 1.0), (2, 3, 9.0)], [(1, 5, 9.0)]]
    ):
        positions = [
            record(n, vehicle_id=v, latitude=1.0, longitude=x) for v, n, x in batch
        ]
        write_table(data, "vehicle_tracking", positions, part)
    assert rows(geofence_fixed_zone(spark, str(data), workspace, zone=SQUARE)) == [
        (1, "OUTSIDE", "INSIDE", "ENTERING"),
        (2, None, "OUTSIDE", "OUTSIDE"),
    ]
    with pytest.raises(ValueError, match="polygon"):
        geofence_fixed_zone(spark, str(data), zone="POINT (1 1)")


def test_vehicle_row_is_deleted_when_no_shipments_remain(spark, data, workspace):
    batches = [
        [(1, "c", 10, 1), (2, "c", 9, 2), (3, "c", 8, 3)],
        [(5, "u", 10, 2), (6, "d", 8, None)],
        [(4, "u", 8, 3)],
    ]
    for part, batch in enumerate(batches):
        columns = ("log_pos", "op", "shipment_id", "vehicle_id")
        write_table(
            data, "shipment_changes", [dict(zip(columns, row)) for row in batch], part
        )
    assert rows(shipments_by_vehicle(spark, str(data), workspace)) == [
        (2, 2, "9,10", "")
    ]


def test_preview_stops_unbounded_stream_at_row_limit(spark, data, tmp_path):
    for part in range(4):
        write_table(
            data, "vehicle_tracking", [record(2 * part + 1), record(2 * part)], part
        )
    live_workspace = Workspace(
        str(tmp_path / "work"), every="100 milliseconds", max_files_per_batch=1
    )
    stream_preview(spark, str(data), live_workspace, limit=3, view="first_rows")
    assert rows(spark.sql("SELECT log_offset FROM first_rows")) == [(0,), (1,), (2,)]
    assert spark.streams.active == []


def test_live_subscription_pushes_only_new_records(spark, data, tmp_path):
    write_table(data, "topic_records", [record(1, topic="a")])
    received = []
    live_workspace = Workspace(str(tmp_path / "work"), every="100 milliseconds")
    subscription = {
        "topics": ["a", "b"],
        "subscribed_at": None,
        "consumer": lambda df: received.append(
            rows(df, "topic", "log_offset", "n_records")
        ),
    }
    with running(
        spark, live_push_subscription, str(data), live_workspace, **subscription
    ):
        for part, topics in enumerate(["abc", "a"], start=1):
            wait_until(lambda: len(received) == part)
            write_table(
                data, "topic_records", [record(part + 1, topic=t) for t in topics], part
            )
        wait_until(lambda: len(received) == 3)
    assert received == [[], [("a", 2, 1), ("b", 2, 1)], [("a", 3, 2)]]


def test_fleet_job_updates_counts_and_driver_lookup_while_running(
    spark, data, tmp_path
):
    def write_log_file(part):
        line = f"B,{part},1,2,3,Overspeed,1:2,4".encode()
        file = {
            "file_path": f"logs/{part}.dat",
            "modified_at": START,
            "file_bytes": line,
        }
        write_table(data, "landed_files", [file], part)

    def read_counts():
        read_only_workspace = Workspace(live_workspace.path, read_only=True)
        return rows(
            fleet_safety_end_to_end(spark, str(data), read_only_workspace), "nof"
        )

    def read_enriched_events():
        unsafe_events = AppendTable(
            live_workspace.folder(spark, "fleet_safety_end_to_end/unsafe_events")
        )
        columns = "msg_value.event_ms", "msg_value.first_name"
        return unsafe_events.has(0) and rows(unsafe_events.read(), *columns)

    write_table(data, "device_messages", [])
    write_table(data, "driver_changes", [])
    write_log_file(0)
    live_workspace = Workspace(str(tmp_path / "work"), every="200 milliseconds")
    with running(spark, fleet_safety_end_to_end, str(data), live_workspace):
        wait_until(lambda: len(spark.streams.active) == 5)
        wait_until(
            lambda: read_counts() == [(1,)] and read_enriched_events() == [(0, None)]
        )
        new_driver = record(0, driver_id=2, driver_row={"first_name": "Ann"})
        write_table(data, "driver_changes", [new_driver], part=1)
        write_log_file(1)
        wait_until(lambda: read_counts() == [(2,)])
        wait_until(lambda: read_enriched_events() == [(0, None), (1, "Ann")])


def test_read_only_workspace_rejects_writes(spark, tmp_path):
    with pytest.raises(PermissionError):
        airports_merge(
            spark, tables("sf0.001"), Workspace(str(tmp_path), read_only=True)
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("publisher", [driver_violation_tiles, arrival_alerts])
def test_downstream_job_can_consume_published_topics(spark, workspace, publisher):
    published_df = publisher(spark, tables("sf0.001"), workspace)
    topics = TopicFolder.open(spark, f"{workspace.path}/{publisher.__name__}/topics")
    with Job(spark, {}, workspace, "follower") as job:
        counts_df = spark.sql(
            "SELECT topic, count(*) AS n FROM {t} GROUP BY topic", t=topics.follow()
        )
        table = materialize(job, counts_df, ["topic"], "counts")
    assert rows(table.read(), "topic", "n") == [("dashboard", published_df.count())]


def test_stream_join_splits_skewed_partition(spark, data, as_if_large):
    for part in range(4):
        offsets = range(5000 * part, 5000 * part + 5000)
        events = [record(n, driver_id=9 if n % 2 else n) for n in offsets]
        write_table(data, "vehicle_tracking", events, part)
    driver_lookup = prepare_lookup_table(
        spark.range(100).selectExpr("id AS driver_id", "string(id) AS name")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_conf), Job(
        spark, str(data), None, "joined"
    ) as job:
        joined_df = enrich(job.stream("vehicle_tracking"), driver_lookup, ["driver_id"])
        query = job.start(
            joined_df.writeStream.option("path", f"{job.folder}/out"), "out"
        )
    assert "skew=true" in query._jsq.explainInternal(False)


def test_stream_failure_stops_other_streams(spark, data, tmp_path):
    write_table(data, "vehicle_tracking", [record(1)])
    live_workspace = Workspace(str(tmp_path / "work"), every="100 milliseconds")
    with pytest.raises(StreamingQueryException), Job(
        spark, str(data), live_workspace, "two"
    ) as job:
        job.each_batch(
            job.stream("vehicle_tracking"), lambda df, batch_id: None, "healthy"
        )
        job.each_batch(
            job.stream("vehicle_tracking"), lambda df, batch_id: 1 / batch_id, "failing"
        )
    assert spark.streams.active == []


def test_registered_sql_functions_work_in_streaming_view(spark, data):
    write_table(data, "vehicle_tracking", [record(1, event_type="Lane Departure")])
    register_functions(spark, "delete_whitespace")
    stream_df = Job(spark, str(data), None, "shown").stream("vehicle_tracking")
    query = start_memory_query(
        spark.sql("SELECT delete_whitespace(event_type) FROM {s}", s=stream_df), "shown"
    )
    try:
        query.processAllAvailable()
        assert rows(spark.table("shown")) == [("LaneDeparture",)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("mode", "shown"), [("complete", [(2,)]), ("update", [(1,), (2,)])]
)
def test_streaming_view_refreshes_and_is_file_backed(spark, tmp_path, mode, shown):
    query = start_memory_query(
        spark.readStream.text(str(tmp_path)).groupBy().count(), "lines", mode
    )
    try:
        assert rows(spark.table("lines")) == []
        for _ in range(2):
            spark.sql("SELECT 'line'").write.mode("append").text(str(tmp_path))
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(spark.table("lines")) == shown and spark.table("lines").inputFiles()
