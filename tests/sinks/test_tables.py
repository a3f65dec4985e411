import shutil
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from millrace.operators.windows import merge_counts
from millrace.sinks.files import write_files
from millrace.sinks.tables import AppendTable, KeyedTable, DeduplicatedTable
from millrace.storage import create_scratch_folder
from tests.support import create_df, rows


def counts(spark, **values):
    return create_df(spark, "key string, n bigint", values.items())


def test_append_skips_replayed_batch(spark, folder):
    AppendTable(folder).append(counts(spark, a=1), 0)
    table = AppendTable(folder)
    assert rows(table.append(counts(spark, a=99), 0)) == [("a", 1)]
    table.append(counts(spark, b=2), 1)
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    assert rows(table.before(1)) == [("a", 1)] and table.before(0) is None


def test_failed_write_exposes_no_partial_data(spark, folder):
    table = AppendTable(folder)
    table.append(counts(spark, a=1), 0)
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "if(id = 7, raise_error('lost'), id) AS n"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, 1)
    assert rows(table.read()) == [("a", 1)]
    table.append(counts(spark, b=2), 1)
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_partition_values_and_empty_batches_round_trip(spark, folder):
    table = AppendTable(folder, partition_by=["key"])
    assert rows(table.append(counts(spark), 0)) == []
    values = [(None, 0), ("007", 1), ("A b/c=%é ", 2), ("a b/c=%é ", 3)]
    table.append(create_df(spark, "key string, n bigint", values), 1)
    assert rows(AppendTable(folder).read()) == values


def test_deduplicated_table_skips_keys_from_earlier_batches(spark, folder):
    batches = [counts(spark, a=1), counts(spark, b=2), counts(spark, a=3, b=3, c=4)]
    for batch_id, batch_df in enumerate(batches):
        for _ in range(2):
            DeduplicatedTable(folder, ["key"]).append(batch_df, batch_id)
    assert rows(AppendTable(folder).read()) == [("a", 1), ("b", 2), ("c", 4)]


def test_deduplicated_table_prunes_key_partitions_by_date(spark, folder, tmp_path):
    def make_events_df(*days):
        values = [(f"event {day}", day and datetime(2024, 10, day)) for day in days]
        return create_df(spark, "key string, at timestamp", values)

    table = DeduplicatedTable(folder, ["key"], dated_by="at")
    table.append(make_events_df(1, 2, None), 0)
    table.append(make_events_df(3), 1)
    # Corrupt this day's key file so the test fails if its partition is read.
    [pruned_file] = tmp_path.glob("_keys/*/day=19997/*.parquet")
    pruned_file.write_bytes(b"not Parquet")
    assert rows(table.append(make_events_df(2, 3, 4, None), 2), "key") == [("event 4",)]


def test_run_purges_only_its_own_superseded_folders(spark, folder, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FAN_IN", 2)
    monkeypatch.setattr(KeyedTable, "READER_GRACE", timedelta(0))
    first_run, second_run = (
        KeyedTable(folder, lambda df: merge_counts(df, ["key"])) for _ in range(2)
    )
    for batch_id, table in enumerate([first_run, second_run, second_run, second_run]):
        table.upsert(counts(spark, a=1), batch_id)
    assert second_run.superseded_folders() == [f"{folder}/batches=00000000_00000000"]
    assert rows(second_run.read()) == [("a", 4)] and rows(second_run.before(3)) == [
        ("a", 3)
    ]


def test_compaction_counts_batches_once_and_limits_folders_read(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FAN_IN", 2)

    def open_table():
        return KeyedTable(folder, lambda df: merge_counts(df, ["key"]))

    for batch_id in range(7):
        for _ in range(2):
            open_table().upsert(
                counts(spark, every=1, **{f"only{batch_id}": batch_id}), batch_id
            )
    for path in open_table().superseded_folders():
        shutil.rmtree(path)
    result_df = open_table().read()
    assert rows(result_df) == [("every", 7), *((f"only{i}", i) for i in range(7))]
    assert len({path.rpartition("/")[0] for path in result_df.inputFiles()}) == 3
    assert rows(open_table().before(6).filter("key = 'every'")) == [("every", 6)]


def test_write_files_preserves_bytes_and_rejects_path_traversal(
    spark, folder, tmp_path
):
    contents = {"a/é x.csv.gz": b"\x00\r\n", "empty": b""}
    schema = "file_path string, file_bytes binary"
    for _ in range(2):
        write_files(create_df(spark, schema, contents.items()), folder / "out box")
    output_dir = tmp_path / "out box"
    paths = [path for path in output_dir.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(output_dir)): path.read_bytes() for path in paths
    } == contents
    with pytest.raises(PySparkException, match="leads out"):
        write_files(
            create_df(spark, schema, [("a/../../escaped", b"")]), folder / "out box"
        )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "stage")
