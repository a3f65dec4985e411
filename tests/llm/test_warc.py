# The pages and archives in this file are synthetic test data; some are intentionally corrupt.

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from millrace.llm import warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive(spark, output_dir, pages, min_revisit_bytes=0, **options):
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, pages).coalesce(2), "payload", "identity"
    )
    chunks = warc.to_chunks(warc.to_records(pages_df, min_revisit_bytes), 1000)
    return warc.write_archives(chunks, str(output_dir), **options)


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    html_bodies = [
        "",
        "é" * 350,
        "x" * 1000,
        "WARC/1.1\r\nContent-Length: 3\r\n\r\n\0" * 200,
    ]
    archive(
        spark,
        tmp_path / "a b",
        [(n, None, html) for n, html in enumerate(html_bodies)],
        file_bytes=1,
    )
    archives = warc.list_archives(spark, str(tmp_path))
    assert archives.count() == len(html_bodies)
    columns = (
        "record_id",
        "chunk_no",
        "data",
        "bytes_so_far",
        "digest_so_far",
        "is_last",
    )
    expected = []
    for n, payload in enumerate(html.encode() for html in html_bodies):
        for chunk_no, start in enumerate(range(0, len(payload) or 1, 700)):
            prefix = payload[: start + 700]
            expected.append(
                (
                    f"urn:page:{n}",
                    chunk_no,
                    prefix[start:],
                    len(prefix),
                    digest(prefix),
                    prefix == payload,
                )
            )
    assert rows(warc.read_chunks(archives, 700), *columns) == expected


@pytest.mark.parametrize(("least", "empty_refers_to"), [(0, "urn:page:5"), (1, None)])
def test_duplicate_payloads_become_revisit_records_referring_to_max_id(
    spark, tmp_path, least, empty_refers_to
):
    pages = [
        (1, "u", "same"),
        (1, "u", "same"),
        (3, "", "same"),
        (3, "", "same"),
        (None, "u", "x"),
    ]
    pages += [(4, "u\r\nWARC-Type: other", None), (5, None, "")]
    summary = warc.summarise_records(
        warc.read_chunks(archive(spark, tmp_path, pages, least))
    )
    assert rows(
        summary, "record_id", "refers_to", "payload_bytes", "payload_digest"
    ) == [
        *[("urn:page:1", "urn:page:3", 4, digest(b"same"))] * 2,
        *[("urn:page:3", None, 4, digest(b"same"))] * 2,
        ("urn:page:4", empty_refers_to, 0, digest(b"")),
        ("urn:page:5", None, 0, digest(b"")),
    ]
    assert summary.filter(
        "NOT verified OR (record_type = 'response') != isnull(refers_to)"
    ).isEmpty()


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    archive(
        spark,
        tmp_path,
        [(7, "http://a.example/é", "hi")],
        date=datetime(2024, 1, 2, tzinfo=UTC),
    )
    [archive_path] = tmp_path.glob("*.warc.gz")
    header, block = zlib.decompress(archive_path.read_bytes(), 31).split(b"\r\n\r\n", 1)
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\nhi\r\n\r\n"
    )
    assert header.decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:7>",
        "WARC-Date: 2024-01-02T00:00:00Z",
        "WARC-Target-URI: http://a.example/%C3%A9",
        f"WARC-Payload-Digest: sha1:{digest(b'hi')}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block) - 4}",
    ]


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    with gzip.open(tmp_path / "big.warc.gz", "wb", 1) as file:
        file.writelines(
            [b"WARC/1.0\r\nContent-Length: 64000000\r\n\r\n", *[bytes(10**6)] * 64]
        )
    tracemalloc.start()
    bytes_read = sum(
        len(row[-1])
        for row in warc._read_archive(str(tmp_path / "big.warc.gz"), 1 << 18)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 64_000_000 and peak_bytes < 4_000_000


def test_reader_stops_at_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-5])
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    chunks = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    assert (
        rows(chunks.filter("is_last"), "record_type", "data")
        == [("resource", b"ok")] * 3
    )
    assert rows(chunks.filter("error IS NOT NULL"), "record_no") == [(1,)] * 3
    with pytest.raises(Exception, match=r"\.warc"):
        warc.summarise_records(chunks)


def test_missing_chunks_raise_and_empty_input_writes_no_files(spark, tmp_path):
    chunks = warc.to_chunks(
        warc.to_records(create_df(spark, PAGE_SCHEMA, [(1, "u", "abcdef")])), 2
    )
    with pytest.raises(PySparkException, match="not together"):
        warc.write_archives(chunks.filter("chunk_no != 1"), str(tmp_path))
    assert (
        rows(warc.summarise_records(warc.read_chunks(archive(spark, tmp_path, []))))
        == []
    )
    assert warc.list_archives(spark, str(tmp_path)).isEmpty()
