"""Jobs that convert raw change feed captures into frames, search documents and edit streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import struct
from millrace.functions.times import from_epoch
from millrace.operators.decoding import Field
from millrace.operators.projection import project, summarize
from millrace.operators.routing import route_by_condition
from millrace.operators.serving import document_id
from millrace.plans.wiki.changes import (
    CHANGE_FIELDS,
    EDIT_ROUTES,
    EDIT_TOPIC,
    LENGTH_FIELDS,
    META_FIELDS,
    TYPED_CHANGE_COLUMNS,
    TYPED_TOPIC,
    changes,
)
from millrace.sinks.tables import AppendTable, UpdatedTable
from millrace.sinks.topics import LOG_POSITION, TopicFolder, to_records
from millrace.sources.captures import forward_fill_event_ids, parse_frames
from millrace.sources.tables import Tables
from millrace.storage import cached
from millrace.streaming.avro_topics import AvroFormat, AvroTopic
from millrace.streaming.job import Job, Workspace


def _fields_to_ddl(fields: Sequence[Field]) -> str:
    return ", ".join(f"`{field.name}` {field.type}" for field in fields)


CHANGE_FORMAT = AvroFormat(
    "RecentChange",
    3,
    f"""{_fields_to_ddl(CHANGE_FIELDS)}, meta struct<{_fields_to_ddl(META_FIELDS)}>,
    length struct<{_fields_to_ddl(LENGTH_FIELDS)}>""",
)

_CHANGED_AT = from_epoch("`timestamp`", "seconds")


def wiki_frames_from_captures(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Parse new captures into SSE frames (ID, event name and concatenated data) and store them."""
    with Job(spark, data, workspace, "wiki_frames_from_captures") as job:
        table = AppendTable(job.folder / "frames")

        def append_batch(frames: DataFrame, batch_id: int) -> None:
            with cached(frames):
                table.append(forward_fill_event_ids(frames), batch_id)

        job.each_batch(
            parse_frames(job.raw_stream("wiki_captures")).drop("closed_at"),
            append_batch,
        )
    return table.read()


def _index_documents(job: Job, typed_changes: DataFrame) -> UpdatedTable:
    index = UpdatedTable(job.folder / "documents", ["doc_id"])
    documents = project(
        typed_changes,
        doc_id=document_id(TYPED_TOPIC, *LOG_POSITION),
        **{name: f"`{name}`" for name in TYPED_CHANGE_COLUMNS}
        | {"timestamp": _CHANGED_AT},
    )
    index.declare(documents.selectExpr("*", "0L AS batch_id").schema)
    job.each_batch(documents, index.replace, "documents")
    return index


def _publish_edits(job: Job, typed_changes: DataFrame) -> TopicFolder:
    edit_struct = struct(
        "`user`",
        "title",
        "meta.domain",
        changed_at=_CHANGED_AT,
        byte_change="try_subtract(length.new, length.old)",
    )
    edits = route_by_condition(
        typed_changes.filter("length.old IS NOT NULL AND length.new IS NOT NULL"),
        EDIT_ROUTES,
    )
    records = to_records(
        edits, [*LOG_POSITION, "route"], topic=EDIT_TOPIC, value=edit_struct
    )
    return job.publish(records, name="edits")


def wiki_changes_end_to_end(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest captures into a typed Avro topic that feeds a search index and two edit streams.

    Returns the indexed document count and the bot and human edit counts and net byte changes,
    grouped by wiki and hour of change.
    """
    with Job(spark, data, workspace, "wiki_changes_end_to_end") as job:
        topic = AvroTopic(job.folder, TYPED_TOPIC, CHANGE_FORMAT).create()
        order_columns = ("capture_id", "frame_no")
        typed_changes = project(
            changes(parse_frames(job.raw_stream("wiki_captures"))),
            *order_columns,
            origin="concat(capture_id, ':', frame_no)",
            record_ts="closed_at",
            msg_key="string(NULL)",
            **TYPED_CHANGE_COLUMNS,
        )
        job.each_batch(
            typed_changes,
            lambda batch_df, batch_id: topic.append(batch_df, batch_id, order_columns),
            "typed",
        )
        job.catch_up()
        index = _index_documents(job, topic.follow())
        edit_topics = _publish_edits(job, topic.follow())
    combined_df = project(
        index.read(), "meta.domain", changed_at="`timestamp`"
    ).unionByName(
        edit_topics.published().selectExpr("route", "msg_value.*"),
        allowMissingColumns=True,
    )
    return summarize(
        combined_df,
        "domain",
        "date_trunc('hour', changed_at) AS hour_start",
        n_documents="count_if(route IS NULL)",
        **{f"n_{route}_edits": f"count_if(route = '{route}')" for route in EDIT_ROUTES},
        **{
            f"{route}_bytes": f"try_sum(if(route = '{route}', byte_change, 0))"
            for route in EDIT_ROUTES
        },
    )
