"""Jobs that ingest CSV, text and image files and publish their contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import identifier, literal, struct
from millrace.functions.text import capture
from millrace.operators.decoding import ACCEPTED, reject_where, split_rejected
from millrace.operators.joins import enrich
from millrace.operators.projection import project, union_all
from millrace.operators.transforms import split_key_value
from millrace.sinks.files import write_files
from millrace.sinks.tables import AppendTable
from millrace.sinks.topics import to_records
from millrace.sources.landing import (
    FILE_NAME,
    find_invalid_csv_files,
    parse_csv_records,
    select_csv_columns,
    extract_file_lines,
    select_files,
)
from millrace.sources.tables import Tables
from millrace.storage import cached
from millrace.streaming.job import Job, Workspace

SPOOL_COLUMNS = ("sensor_id", "reading_time", "reading_type", "reading_value", "note")


def _route_checked_files(files: DataFrame) -> DataFrame:
    """Route validated files to ``processed`` or ``error``, with a ``.reason`` file per failure."""
    target_path = f"concat(if({ACCEPTED}, 'processed/', 'error/'), file_path)"
    _, rejected = split_rejected(files)
    return union_all(
        project(files, file_path=target_path, file_bytes="file_bytes"),
        project(
            rejected,
            file_path=f"concat({target_path}, '.reason')",
            file_bytes="binary(concat(rejection.reason, ': ', rejection.detail))",
        ),
    )


def spool_csv_ingest(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    glob: str = "spool/*.csv",
    columns: Sequence[str] = SPOOL_COLUMNS,
) -> DataFrame:
    """Publish the rows of spooled CSV files, keyed by the file name's numeric prefix.

    Any validation error rejects the entire file. Each file is then copied to the job's
    ``processed`` or ``error`` directory; the landing directory is never modified.
    """
    with Job(spark, data, workspace, "spool_csv_ingest") as job:
        topic_table = AppendTable(job.folder / "topics")
        error_table = AppendTable(job.folder / "failures")

        def ingest_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch), cached(parse_csv_records(batch)) as parsed:
                errors = error_table.append(
                    find_invalid_csv_files(parsed, columns), batch_id
                )
                records = to_records(
                    enrich(
                        select_csv_columns(parsed, columns), errors, ["file_path"]
                    ).filter(ACCEPTED),
                    ["file_path", "row_no"],
                    topic="'spooled-readings'",
                    key=capture(FILE_NAME, r"\A([0-9]+)"),
                    value=struct(*map(identifier, columns)),
                )
                topic_table.append(records, batch_id)
                write_files(
                    _route_checked_files(enrich(batch, errors, ["file_path"])),
                    job.folder,
                )

        job.each_batch(select_files(job.raw_stream("landed_files"), glob), ingest_batch)
    return topic_table.read().selectExpr(
        "file_path", "row_no", "msg_key", "msg_value.*"
    )


def binary_files_to_records(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    glob: str = "images/**.png",
    topic: str = "binary-content",
) -> DataFrame:
    """Publish each image as a binary record keyed by file name and return SHA-256 digests."""
    with Job(spark, data, workspace, "binary_files_to_records") as job:
        files = select_files(job.stream("landed_files"), glob)
        records = to_records(
            reject_where(
                files, "file_bytes IS NULL", "unreadable", "the file has no content"
            ),
            ["file_path"],
            topic=literal(topic),
            key=FILE_NAME,
            value="file_bytes",
            raw="file_bytes",
        )
        topics = job.publish(records)
    return project(
        topics.published(),
        "file_path",
        "topic AS out_topic",
        "msg_key",
        n_bytes="bigint(octet_length(msg_value))",
        sha256="sha2(msg_value, 256)",
    )


def keyed_lines_publish(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    glob: str = "keyed/*.txt",
    separator: str = ",",
) -> DataFrame:
    """Load text files into a topic, splitting each line into key and value at ``separator``."""
    with Job(spark, data, workspace, "keyed_lines_publish") as job:
        lines = extract_file_lines(select_files(job.stream("landed_files"), glob))
        records = to_records(
            split_key_value(lines, "line", separator),
            ["file_path", "line_no"],
            topic="'keyed-lines'",
            key="msg_key",
            value="msg_value",
        )
        topics = job.publish(records)
    return topics.published().drop("topic")
