import csv
import io
import random

import pytest

from millrace.session import temporary_settings
from millrace.sources import landing
from millrace.sources.captures import forward_fill_event_ids, parse_frames
from millrace.sources.tables import SCHEMAS
from tests.support import parse_sse_events, create_df, rows

COLUMNS = ["a", "b", "c"]


def files(spark, contents):
    values = [(path, text.encode()) for path, text in contents.items()]
    return create_df(spark, "file_path string, file_bytes binary", values).repartition(
        2
    )


@pytest.fixture(params=["whole", "in blocks"])
def cutting(request, spark, monkeypatch):
    """Run each test with unsplit files, then with a partition size that forces block splitting."""
    monkeypatch.setattr(landing, "RECORDS_PER_BLOCK", 2)
    max_partition_bytes = "128m" if request.param == "whole" else "4"
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
    ):
        yield


@pytest.mark.parametrize(
    ("glob", "expected"),
    [("in/*.png", ["in/é x.png"]), ("in/**.png", ["in/deep/y.png", "in/é x.png"])],
)
def test_select_files_filters_by_glob(spark, glob, expected):
    paths = [
        "in/é x.png",
        "in/deep/y.png",
        "in/y.PNG",
        "in/y.png.tmp",
        "in/ypng",
        "xin/y.png",
    ]
    matched_df = landing.select_files(files(spark, dict.fromkeys(paths, "")), glob)
    assert [path for (path,) in rows(matched_df, "file_path")] == expected


def test_empty_lines_count_toward_line_numbers_but_not_row_numbers(spark, cutting):
    files_df = files(spark, {"f": "head\r\n\r\n \nlast", "empty": ""})
    assert rows(landing.extract_file_lines(files_df)) == [
        ("f", 1, "head"),
        ("f", 3, " "),
        ("f", 4, "last"),
    ]
    assert rows(landing.extract_data_lines(files_df)) == [
        ("f", 1, " "),
        ("f", 2, "last"),
    ]


def test_quoted_csv_round_trips(spark, cutting):
    rng = random.Random(8)
    tokens = ["x", "é", " ", ",", '"', "\n", "\r\n", "\\"]
    contents, expected = {}, []
    for file_no in range(40):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample(COLUMNS, 3),
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        for row_no in range(1, rng.randrange(8)):
            cells = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in COLUMNS]
            writer.writerow(dict(zip(COLUMNS, cells)))
            expected.append(
                (f"{file_no:02}", row_no, *(cell or None for cell in cells))
            )
        csv_text = buffer.getvalue()
        contents[f"{file_no:02}"] = csv_text.rstrip("\r\n") if file_no % 2 else csv_text
    records_df = landing.parse_csv_records(files(spark, contents))
    assert landing.find_invalid_csv_files(records_df, COLUMNS).isEmpty()
    assert rows(landing.select_csv_columns(records_df, COLUMNS)) == expected


def test_any_csv_error_rejects_entire_file(spark, cutting):
    # Synthetic files, most of them intentionally malformed.
    cases = {
        "": None,
        "\r\n\n": None,
        'a,b,c\n5" pipe,,': None,
        "a,b\n1,2\n": "wrong_header",
        "a,b,b\n1,2,3\n": "wrong_header",
        "a,b,c\n1,2,3\n1,2\n": "wrong_field_count",
        "a,b,c\n1,2,3,\n": "wrong_field_count",
        'a,b,c\n1,2,"open\n1,2,3\n': "open_quote",
        'a,b,c\n1,2,"open""': "open_quote",
    }
    records_df = landing.parse_csv_records(files(spark, {text: text for text in cases}))
    rejections = dict(
        rows(
            landing.find_invalid_csv_files(records_df, COLUMNS),
            "file_path",
            "rejection.reason",
        )
    )
    assert dict.fromkeys(cases) | rejections == cases


def test_large_files_and_fields_are_not_truncated(spark):
    large_field = 'line ""quoted""\n' * 30_000
    files_df = files(
        spark, {"f": "a,b,c\n" + "1,2,3\n" * 30_000 + f'1,2,"{large_field}"'}
    )
    assert landing.find_invalid_csv_files(
        landing.parse_csv_records(files_df), COLUMNS
    ).isEmpty()
    parsed_df = landing.select_csv_columns(landing.parse_csv_records(files_df), COLUMNS)
    assert rows(parsed_df, "count(*)", "max(length(c))") == [
        (30_001, len(large_field.replace('""', '"')))
    ]


def test_large_file_is_split_across_partitions(spark):
    line_counts = {"large": 60_000} | {f"small{n}": 2000 for n in range(60)}
    contents = {
        name: "\n".join(map(str, range(1, count + 1)))
        for name, count in line_counts.items()
    }
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with temporary_settings(spark, small_partition_conf):
        lines_df = landing.extract_file_lines(files(spark, contents))
        actual = rows(lines_df, "file_path", "spark_partition_id()", "line_no = line")
    assert len(actual) == 180_000 and all(
        line_no_matches for _, _, line_no_matches in actual
    )
    assert (
        len({partition_id for name, partition_id, _ in actual if name == "large"}) > 2
    )


def test_parsed_frames_match_reference_sse_parser(spark, cutting):
    # Synthetic captures, most of them intentionally malformed.
    rng = random.Random(3)
    lines = [
        "",
        "",
        "data",
        "data:",
        "data: a",
        "data:  é\u2028b",
        "Data: x",
        "datax",
        ":c",
        " ",
    ]
    lines += [
        "event: ping",
        "event",
        "id: 7",
        "id:8",
        "id",
        "id: a\0",
        "\ufeffdata: m",
        "retry: 1",
    ]
    line_endings = [b"\n", b"\n", b"\r\n", b"\r", b"\xc3\n"]
    captures = [
        b"".join(
            line.encode() + rng.choice(line_endings)
            for line in rng.choices(lines, k=n % 40)
        )
        for n in range(400)
    ]
    values = [(n, None, data[: len(data) - n % 3]) for n, data in enumerate(captures)]
    frames_df = forward_fill_event_ids(
        parse_frames(create_df(spark, SCHEMAS["wiki_captures"], values))
    )
    expected = [
        (n, *event) for n, _, data in values for event in parse_sse_events(data)
    ]
    assert rows(frames_df.drop("closed_at")) == expected


def test_read_landing_folder_matches_landing_table_format(spark, tmp_path):
    image_path = tmp_path / "in box" / "images" / "dock é.png"
    image_path.parent.mkdir(parents=True)
    image_path.write_bytes(b"\x89PNG")
    files_df = landing.read_landing_folder(spark, str(tmp_path / "in box"))
    assert rows(files_df, "file_path", "file_bytes") == [
        ("images/dock é.png", b"\x89PNG")
    ]
    assert (
        landing.read_landing_folder(spark, str(tmp_path), streaming=True).dtypes
        == files_df.dtypes
    )
