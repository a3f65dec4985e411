"""Tests for the outputs that jobs write to their workspace in addition to the returned result."""

import json
from pathlib import Path

import pytest

from millrace import Job, Workspace
from millrace.__main__ import main
from millrace.plans.fleet import expected_sql as fleet_sql
from millrace.plans.fleet.model import TRACKING_FIELDS
from millrace.plans.fleet.tracking import STATE_FIELDS
from millrace.plans.lake.flights import load_flight_folder
from millrace.sinks.topics import TopicFolder, to_kafka_records
from millrace.sources.files import AVRO, table_name
from millrace.storage import Location
from tests.plans.expectations import JOBS
from tests.support import (
    assert_tables_equal,
    create_df,
    query_duckdb,
    rows,
    tables,
    write_table,
)


@pytest.fixture(scope="module")
def data():
    return tables("sf0.001")


@pytest.fixture
def run(spark, tmp_path, data):
    """Provide a function that runs a job and returns its result and output directory."""

    def run_job(name, source_dir=data, **parameters):
        return (
            JOBS[name](spark, source_dir, Workspace(str(tmp_path)), **parameters),
            tmp_path / name,
        )

    return run_job


def count(data, sql):
    return query_duckdb(data, sql).num_rows


def test_fleet_safety_outputs_reconcile_with_input(spark, data, run):
    _, job_dir = run("fleet_safety_end_to_end")
    accepted_sql = f"FROM ({fleet_sql.TRACKING_REFINE})"
    n_input = count(data, fleet_sql.MQTT_POSITION_BRIDGE) + count(
        data, fleet_sql.TRUCK_LOG_INGEST
    )

    refined_df = spark.read.parquet(f"{job_dir}/refined")
    rejected_df = refined_df.filter("topic IS NULL AND rejection.reason IS NOT NULL")
    assert (
        refined_df.count() == n_input == count(data, accepted_sql) + rejected_df.count()
    )
    assert set(rows(rejected_df, "feed")) == {("Tracking_SysA",), ("Tracking_SysB",)}
    archive_df = spark.read.format(AVRO).load(f"{job_dir}/archive")
    assert_tables_equal(
        archive_df.select(*TRACKING_FIELDS), query_duckdb(data, accepted_sql)
    )
    unsafe_df = spark.read.parquet(f"{job_dir}/unsafe_events").select("msg_value.*")
    enriched_sql = f"""SELECT {", ".join(unsafe_df.columns)} {accepted_sql}
        LEFT JOIN ({fleet_sql.DRIVER_CURRENT_TABLE}) USING (driver_id)
        WHERE event_type != 'Normal'"""
    assert_tables_equal(unsafe_df, query_duckdb(data, enriched_sql))

    states = {}
    keyed_df = archive_df.filter("vehicle_id IS NOT NULL")
    for row in rows(
        keyed_df, "vehicle_id", "arrived_at", "origin", "position", *STATE_FIELDS
    ):
        value_pairs = zip(row[4:], states.get(row[0], row[4:]))
        states[row[0]] = [old if new is None else new for new, old in value_pairs]
    stored_rows = rows(
        spark.read.parquet(f"{job_dir}/vehicle_states"), "vehicle_id", *STATE_FIELDS
    )
    assert stored_rows == [(vehicle_id, *state) for vehicle_id, state in states.items()]


def test_hourly_archive_limits_records_per_file_without_data_loss(spark, data, run):
    result_df, job_dir = run("tracking_hourly_archive", records_per_file=12)
    archive_df = spark.read.format(AVRO).load(f"{job_dir}/archive")
    source_df = spark.read.parquet(f"{data}/vehicle_tracking.parquet")
    assert rows(archive_df, *source_df.columns) == rows(source_df)
    assert not archive_df.filter("topic IS NULL").isEmpty()
    assert rows(archive_df.groupBy("_metadata.file_path").count(), "max(count)") == [
        (12,)
    ]
    topic_dir = job_dir / "archive" / "topic_folder=vehicle_tracking_refined"
    assert all(
        list((topic_dir / name).glob("*.avro")) for (name,) in rows(result_df, "folder")
    )


def test_partition_archive_limits_records_per_file_and_preserves_offset_order(run):
    result_df, job_dir = run("topic_partition_archive", records_per_file=4)
    for name, n_records in rows(result_df, "folder", "n_records"):
        paths = sorted((job_dir / name).rglob("*.json"))
        lines_per_file = [path.read_text().splitlines() for path in paths]
        offsets = [
            json.loads(line)["log_offset"] for lines in lines_per_file for line in lines
        ]
        assert max(map(len, lines_per_file)) <= 4
        assert offsets == sorted(set(offsets)) and len(offsets) == n_records


def test_spooled_files_are_archived_unchanged(run):
    data_dir = tables("sf0.01")
    result_df, job_dir = run("spool_csv_ingest", data_dir)
    spooled_files = query_duckdb(
        data_dir, "FROM landed_files WHERE file_path LIKE 'spool/%.csv'"
    ).to_pylist()

    def read_archived_files(status):
        files = (job_dir / status).rglob("*.csv")
        return {
            str(file.relative_to(job_dir / status)): file.read_bytes() for file in files
        }

    processed = read_archived_files("processed")
    failed = read_archived_files("error")
    assert processed | failed == {
        file["file_path"]: file["file_bytes"] for file in spooled_files
    }
    assert failed and not set(failed) & set(processed)
    assert all((job_dir / "error" / f"{path}.reason").read_text() for path in failed)
    assert {path for (path,) in rows(result_df, "file_path")} <= set(processed)


@pytest.mark.parametrize(
    ("name", "output", "kept"),
    [
        ("cdc_parse_events", "topics/topic_folder=rejected", "rejection.raw_text"),
        ("cdc_person_replica", "rejected", "envelope"),
        ("social_post_documents", "rejected", "payload"),
        ("sensor_month_buckets", "rejected", "msg_value"),
        (
            "legacy_positions_to_json",
            "topics/topic_folder=rejected",
            "rejection.record_b64",
        ),
        (
            "dangerous_driving_validated",
            "topics/topic_folder=rejected",
            "rejection.record_b64",
        ),
        ("header_key_chain", "topics/topic_folder=rejected", "rejection.record_b64"),
        ("outbox_route", "topics/*/topic_folder=rejected", "event_id"),
        ("flights_refine", "rejected", "line"),
        ("topic_compact", "rejected", "msg_value"),
    ],
)
def test_invalid_records_are_quarantined(spark, run, name, output, kept):
    _, job_dir = run(name, tables("sf0.01"))
    assert (
        not spark.read.parquet(f"{job_dir}/{output}")
        .filter(f"{kept} IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("name", "options"),
    [("cdc_route_topics", {}), ("outbox_route", {"template": "{}"})],
)
def test_topic_names_are_preserved(spark, tmp_path, run, name, options):
    topic_names = [
        "007",
        "KundeGeändert",
        "__HIVE_DEFAULT_PARTITION__",
        "rejected",
        "t" * 249,
    ]
    write_table(
        tmp_path / "in", "cdc_events", [{"topic": topic} for topic in topic_names]
    )
    events = [{"event_id": topic, "event_type": topic} for topic in ["", *topic_names]]
    write_table(tmp_path / "in", "outbox_events", events)
    _, job_dir = run(name, str(tmp_path / "in"), **options)
    topics = TopicFolder.open(spark, f"{job_dir}/topics")
    with Job(spark, {}, None, "relay") as job:
        relayed = job.publish(to_kafka_records(topics.follow()))
    assert (
        rows(topics.published(), "topic")
        == rows(relayed.read(), "topic")
        == list(zip(topic_names))
    )


def test_planes_external_table_is_registered_with_its_columns(spark, run):
    _, job_dir = run("planes_by_year")
    name = table_name("planes", Location(spark, f"{job_dir}/planes"))
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    assert spark.table(name).columns[::4] == ["tailnum", "model", "year"]


def test_airports_merge_is_idempotent(spark, run):
    first_df, _ = run("airports_merge", tables("sf0.01"))
    second_df, job_dir = run("airports_merge", tables("sf0.01"))
    assert rows(second_df.drop("merge_action")) == rows(first_df.drop("merge_action"))
    assert second_df.filter("merge_action = 'inserted'").isEmpty()
    rejected_rows = rows(
        spark.read.parquet(f"{job_dir}/rejected"), "file_path", "row_no"
    )
    assert 0 < len(rejected_rows) == len(set(rejected_rows))


def test_typed_wiki_changes_keep_nested_schema_and_drop_log_fields(spark, run):
    _, job_dir = run("wiki_typed_changes")
    dtypes = dict(
        spark.read.format(AVRO).load(f"{job_dir}/topics").select("msg_value.*").dtypes
    )
    assert dtypes["length"] == "struct<old:bigint,new:bigint>"
    assert not [
        name for name in dtypes if name.startswith(("log_", "$", "server_script"))
    ]


def test_writer_schema_and_models_are_saved(spark, run):
    _, job_dir = run("avro_encode_tracking", schema_id=7)
    fields = json.loads((job_dir / "schemas" / "7.avsc").read_text())["fields"]
    assert fields[1] == {"name": "event_ms", "type": ["null", "long"], "default": None}
    _, job_dir = run("flight_delay_model_runs")
    for path, intercept in rows(
        spark.read.parquet(f"{job_dir}/runs"), "model_file", "intercept"
    ):
        assert json.loads(Path(path).read_text())["intercept"] == intercept


def test_flight_files_are_loaded_exactly_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i, text in enumerate(["Year,Month\n2008,1,NA\n", "2008,,3\r\n"]):
        (tmp_path / "in" / f"flights_{i}.csv").write_text(text)
        flights_df = load_flight_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows(flights_df, "year", "month", "day_of_month") == [
        (2008, None, 3),
        (2008, 1, None),
    ]
    assert list(tmp_path.glob("out/flights_refine/flights/*/year=2008/month=1"))


def test_jobs_accept_dataframes_instead_of_input_directory(spark):
    airports_df = create_df(
        spark, "country string", [("CH",), ("ch",), ("",), (None,), (None,)]
    )
    counts_df = JOBS["airports_by_country"](spark, {"airports": airports_df})
    assert rows(counts_df) == [(None, 2), ("", 1), ("CH", 1), ("ch", 1)]


def test_cli_lists_and_runs_jobs(spark, data, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    parameter_args = ["--set", "now=2024-10-28T13:00", "--set", "bucket=600"]
    path_args = ["--data", data, "--output", f"{tmp_path}/out"]
    main(["run", "social_post_histogram", *path_args, *parameter_args])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6
    with pytest.raises(SystemExit):
        main(["run", "topic_tail", "--data", data, "--set", "unknown=1"])
