"""Read and write web archives (WARC 1.1) as a table of chunks.

A record spans one or more rows keyed by ``record_id`` and ``chunk_no``, each holding a bounded
slice of the payload in ``data``. The reader and writer both stream, so neither buffers a whole
record, and the reader computes the payload's SHA-1 incrementally.

Spark has no streaming binary file format, so tasks open archives through PyArrow's file systems.
The folder must therefore be accessible with the executors' own credentials.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.frames import broadcast_if_small, map_partitions
from millrace.storage import Location, store

CHUNK_BYTES = 1 << 20

CHUNK_SCHEMA = """path string, record_no bigint, record_id string, record_type string, target_uri string,
    date string, refers_to string, stated_digest string, chunk_no int, is_last boolean,
    bytes_so_far bigint, digest_so_far string, error string, data binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:page:"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512


def to_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Convert each row of ``pages(page_id, url, html)`` to a record with a UTF-8 HTML payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the ``response`` and the rest become ``revisit`` records that refer to it. Only
    digests are shuffled to find duplicates. Null HTML is treated as empty, and a missing URL
    defaults to the record id. Duplicate rows produce duplicate records. Extra columns and rows
    with a null id are ignored.
    """
    rows = pages.filter("page_id IS NOT NULL").select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    # The archive identifies payloads by SHA-1, which is too weak to use for deduplication.
    rows = rows.withColumn("identity", F.unhex(F.sha2("payload", 256)))
    originals = (
        rows.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("identity")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = F.col("page_id") != F.col("original")
    record_id = F.concat(F.lit(_PAGE_URN), "page_id")
    return rows.join(
        broadcast_if_small(store(originals, "originals")), "identity", "left"
    ).select(
        record_id.alias("record_id"),
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.coalesce(F.nullif("url", F.lit("")), record_id).alias("target_uri"),
        F.when(is_revisit, F.concat(F.lit(_PAGE_URN), "original")).alias("refers_to"),
        "payload",
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id generated by ``to_records``."""
    return F.replace(record_id_col, F.lit(_PAGE_URN)).try_cast("bigint")


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes``, ``payload_sha1``, ``chunk_no`` and ``data``.

    Empty payloads and revisit records, whose payload is not stored, produce one empty chunk.
    """
    with_metadata = records.withColumns(
        {
            "payload_bytes": F.octet_length("payload").cast("bigint"),
            "payload_sha1": F.unhex(F.sha1("payload")),
            "payload": F.expr("IF(record_type = 'revisit', X'', payload)"),
        }
    )
    chunk_numbers = F.expr(
        f"sequence(0, int(greatest(octet_length(payload) - 1, 0) div {chunk_bytes}))"
    )
    chunks = F.transform(
        chunk_numbers,
        lambda n: F.substring("payload", n * chunk_bytes + 1, chunk_bytes),
    )
    base_df = with_metadata.drop("chunk_no", "data")
    return base_df.select("*", F.posexplode(chunks).alias("chunk_no", "data")).drop(
        "payload"
    )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _head(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\r\n" for line in [*lines, ""]).encode()


def _serialize_record(
    first_chunk: dict, chunks: Iterator[dict], date: str, media_type: str
) -> Iterator[bytes]:
    """Yield the bytes of the record that starts at ``first_chunk`` and continues in ``chunks``."""
    size = first_chunk["payload_bytes"]
    is_revisit = first_chunk["record_type"] == "revisit"
    http_header = _head(
        ["HTTP/1.1 200 OK", f"Content-Type: {media_type}", f"Content-Length: {size}"]
    )
    remaining = 0 if is_revisit else size
    fields = {
        "WARC-Type": first_chunk["record_type"],
        "WARC-Record-ID": f"<{quote(first_chunk['record_id'], _URI_SAFE_CHARS)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(first_chunk["target_uri"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(first_chunk['payload_sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + remaining,
    }
    if is_revisit:
        fields["WARC-Refers-To"] = (
            f"<{quote(first_chunk['refers_to'], _URI_SAFE_CHARS)}>"
        )
        fields["WARC-Profile"] = _REVISIT_PROFILE
    yield _head(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    ) + http_header
    for chunk_no, chunk in enumerate(itertools.chain([first_chunk], chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            raise ValueError(
                f"the chunks of {first_chunk['record_id']} are not together and in order"
            )
        yield chunk["data"]
        remaining -= len(chunk["data"])
        if remaining <= 0:
            break
    if remaining:
        raise ValueError(
            f"the chunks of {first_chunk['record_id']} do not add up to {size} bytes"
        )
    yield _END_OF_RECORD


def write_archives(
    chunks: DataFrame,
    folder: str,
    date: datetime | None = None,
    media_type: str = "text/html; charset=utf-8",
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Write ``to_chunks`` output as ``.warc.gz`` files and return their ``path`` and ``bytes``.

    A record's chunks must be contiguous and in order; if they were shuffled, repartition by
    ``record_id`` and sort first. Each record is a separate gzip member. A file is closed once it
    reaches ``file_bytes`` and gets its final name only when complete. Retried tasks write new
    files, so use the returned manifest, which is materialized, to identify the valid ones.
    """
    target = Location(chunks.sparkSession, folder)
    target.make_folder()
    uri = target.uri
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches):
        filesystem, fs_path = _locate(uri)
        slices = (
            batch.slice(start, 16)
            for batch in batches
            for start in range(0, len(batch), 16)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{fs_path}/_{name}", compression=None
            ) as file:
                for first_chunk in itertools.chain([first_row], rows):
                    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
                    for part in _serialize_record(
                        first_chunk, rows, timestamp, media_type
                    ):
                        file.write(compressor.compress(part))
                    file.write(compressor.flush())
                    if (size := file.tell()) >= file_bytes:
                        break
            filesystem.move(f"{fs_path}/_{name}", f"{fs_path}/{name}")
            yield [f"{uri}/{name}"], [size]

    return store(
        map_partitions(chunks, "path string, bytes bigint", write_partition), "archives"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``bytes`` of all ``.warc`` and ``.warc.gz`` files."""
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder, "binaryFile")
    return files.selectExpr("_metadata.file_path AS path", "length AS bytes")


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line; return the fields by lowercase name and the byte count."""
    fields, name, bytes_read = {}, "", 0
    while bytes_read < max_bytes:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        if not line:
            raise EOFError("the archive ends inside a header")
        if line in (b"\r\n", b"\n"):
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name in fields:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    if bytes_read >= _MAX_HEADER_BYTES:
        raise ValueError("a header is too long")
    return fields, bytes_read


def _read_payload(
    stream: BinaryIO, fields: dict[str, str], chunk_bytes: int
) -> Iterator[tuple]:
    """Yield ``(chunk_no, is_last, bytes_so_far, digest_so_far, data)`` for each payload chunk."""
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    size = int(fields["content-length"])
    if fields.get("content-type", "").lower().startswith("application/http"):
        size -= _read_headers(stream, min(size, _MAX_HEADER_BYTES))[1]
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in range(max(1, -(-size // chunk_bytes))):
        data = stream.read(expected_bytes := min(chunk_bytes, size - bytes_read))
        if len(data) < expected_bytes:
            raise EOFError("the archive ends inside a payload")
        digest.update(data)
        bytes_read += len(data)
        yield chunk_no, bytes_read == size, bytes_read, base64.b32encode(
            digest.digest()
        ).decode(), data


def _read_archive(path: str, chunk_bytes: int) -> Iterator[tuple]:
    names = "record-id", "type", "target-uri", "date", "refers-to", "payload-digest"
    filesystem, fs_path = _locate(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression=None), 1 << 16
    ) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        for record_no in itertools.count():
            metadata = [None] * len(names)
            try:
                while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
                    pass
                if not line:
                    return
                if not line.startswith(b"WARC/"):
                    raise ValueError("a record does not start with the WARC version")
                fields, _ = _read_headers(stream, _MAX_HEADER_BYTES)
                metadata = [
                    fields.get(f"warc-{name}", "").strip("<>") or None for name in names
                ]
                for *progress, data in _read_payload(stream, fields, chunk_bytes):
                    yield path, record_no, *metadata, *progress, None, data
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
                yield path, record_no, *metadata, None, False, None, None, str(exc), b""
                return


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read plain or gzipped ``archives(path)`` into ``CHUNK_SCHEMA`` rows, one task per file.

    ``path`` and ``record_no`` identify a record even if ids are duplicated. The payload excludes
    HTTP headers. ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative, so on the
    ``is_last`` row they cover the whole payload. A corrupt file produces a final row with ``error``
    set; the records before it remain valid.
    """

    def read_partition(batches):
        buffer, buffer_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_archive(path, chunk_bytes):
                buffer.append(row)
                buffer_bytes += len(row[-1]) + _ROW_BYTES
                if buffer_bytes >= _BATCH_BYTES:
                    yield list(zip(*buffer))
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    paths = archives.select("path")
    return map_partitions(
        paths.repartitionByRange(max(paths.count(), 1), "path"),
        CHUNK_SCHEMA,
        read_partition,
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` as read.

    A revisit takes these values from the record it refers to, or nulls if that record is missing.
    ``verified`` is true if the digest matches the declared one. Corrupt files raise an error.
    """
    is_last = F.when(F.col("error").isNull(), F.col("is_last")).otherwise(
        F.raise_error(F.concat_ws(": ", "path", "error"))
    )
    metadata_cols = "record_id", "record_type", "target_uri", "refers_to"
    payload_exprs = "bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest"
    records = store(
        chunks.filter(is_last).selectExpr(
            *metadata_cols, "stated_digest", *payload_exprs
        ),
        "records",
    )
    non_revisits = records.filter("record_type IS DISTINCT FROM 'revisit'")
    originals = non_revisits.selectExpr(
        "record_id AS refers_to", "stated_digest", "payload_bytes", "payload_digest"
    )
    revisits = (
        records.filter("record_type = 'revisit'")
        .drop("payload_bytes", "payload_digest")
        .join(store(originals.distinct()), ["refers_to", "stated_digest"], "left")
    )
    return non_revisits.unionByName(revisits).selectExpr(
        *metadata_cols,
        "payload_bytes",
        "payload_digest",
        "upper(stated_digest) <=> concat('SHA1:', coalesce(payload_digest, '')) AS verified",
    )
