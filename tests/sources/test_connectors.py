from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest

from millrace.operators.projection import extend
from millrace.sinks.topics import kafka_writer, to_kafka_records
from millrace.sources import captures, files
from millrace.sources.database import JdbcTable, Poller
from millrace.sources.kafka import read_kafka
from millrace.sources.tables import SCHEMAS
from tests.support import create_df, rows


@pytest.mark.parametrize("file_format", ["csv", "json", "avro", "parquet"])
def test_files_round_trip_with_inferred_schema(spark, tmp_path, file_format):
    values = [(1, "a, b"), (2, None)]
    writer = create_df(spark, "id bigint, name string", values).write.option(
        "header", True
    )
    writer.format(files.AVRO if file_format == "avro" else file_format).save(
        f"{tmp_path}/out"
    )
    assert rows(files.read_files(spark, f"{tmp_path}/out", file_format)) == values


def test_read_lines_reads_only_files_matching_glob(spark, tmp_path):
    (tmp_path / "rotated.dat").write_bytes(b"one\r\n\ntwo")
    (tmp_path / "growing.tmp").write_bytes(b"three")
    assert rows(files.read_lines(spark, str(tmp_path), "*.dat"), "line") == [
        ("one",),
        ("two",),
    ]


def test_parse_frames_concatenates_data_lines(spark, tmp_path):
    capture = ':ok\n\nevent: ping\ndata:\n\nid: 7\ndata: {"a":\ndata:  1}\n\n'
    (tmp_path / "capture.txt").write_text(capture, newline="\r\n")
    frames_df = captures.parse_frames(captures.read_captures(spark, str(tmp_path)))
    assert rows(frames_df, "event_id", "event_name", "event_data") == [
        (None, "ping", ""),
        ("7", "message", '{"a":\n 1}'),
    ]


def test_register_external_table_discovers_new_partitions(spark, tmp_path):
    def add_partition_and_count(year):
        create_df(spark, "n int", [(1,)]).write.parquet(f"{tmp_path}/year={year}")
        files.register_external_table(
            spark, "by_year", str(tmp_path), "n int, year int", partition_by=["year"]
        )
        return spark.table("by_year").count()

    assert [add_partition_and_count(2023), add_partition_and_count(2024)] == [1, 2]


def test_jdbc_table_uses_partitioned_read():
    mock_spark = Mock()
    JdbcTable("jdbc:postgresql://db.example/crm", "airports", "id", (1, 900), 4).read(
        mock_spark
    )
    mock_spark.read.format.assert_called_once_with("jdbc")
    mock_spark.read.format().options.assert_called_once_with(
        url="jdbc:postgresql://db.example/crm",
        dbtable="airports",
        partitionColumn="id",
        lowerBound="1",
        upperBound="900",
        numPartitions="4",
        fetchsize="10000",
    )
    with pytest.raises(ValueError, match="bounds"):
        JdbcTable("jdbc:postgresql://db.example/crm", "airports", "id").options()


def test_poller_persists_high_watermark_across_runs(spark, folder):
    def poll(poll_no, until_day, change_days, **options):
        values = [
            (key, day and datetime(2024, 10, day))
            for key, day in enumerate(change_days)
        ]
        source_df = create_df(spark, "id int, changed timestamp", values)
        poller = Poller(
            folder, "changed", lambda df: extend(df, topic="'t'"), **options
        )
        emitted_df = poller.poll(source_df, poll_no, datetime(2024, 10, until_day))
        return [key for (key,) in rows(emitted_df, "id")], poller.topics.read().count()

    assert poll(1, 10, [5, 8, 11, None]) == ([0, 1], 2)
    assert poll(1, 10, [9, 9, 9, 9]) == ([0, 1], 2)
    assert poll(2, 10, [7, 8, 11, None]) == ([], 2)
    assert poll(3, 11, [9, 8, 11, None]) == ([0, 2], 4)
    assert poll(4, 12, [9, 10], overlap=timedelta(days=2)) == ([1], 5)
    assert poll(5, 12, [9, 10, 11]) == ([], 5)


def test_records_convert_to_and_from_kafka_schema(spark):
    records_df = create_df(
        spark,
        "topic string, msg_key bigint, msg_value struct<a: int>, line_no int",
        [("t", 7, (1,), 3)],
    )
    sent_df = to_kafka_records(records_df)
    assert rows(sent_df) == [
        ("t", b"7", b'{"a":1}', [{"key": "line_no", "value": b"3"}])
    ]

    mock_spark = Mock()
    metadata_exprs = ("0 AS partition", "0L AS offset", "now() AS timestamp")
    mock_spark.readStream.format().options().load.return_value = sent_df.selectExpr(
        "*", *metadata_exprs
    )
    received_df = read_kafka(
        mock_spark, "broker.example:9092", ["t", "u"], start="latest"
    )
    assert received_df.dtypes == create_df(spark, SCHEMAS["topic_records"], []).dtypes
    options = mock_spark.readStream.format().options.call_args.kwargs
    assert (options["subscribe"], options["startingOffsets"]) == ("t,u", "latest")


def test_kafka_writer_accepts_records_without_origin_columns(spark):
    rate_df = spark.readStream.format("rate").load()
    records_df = rate_df.selectExpr(
        "'t' AS topic", "value AS msg_key", "X'00' AS msg_value"
    )
    assert kafka_writer(records_df, "broker.example:9092") is not None
