"""Streaming jobs that convert wiki event frames to typed changes, documents and edit statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json import may_contain_string
from millrace.functions.sql import literal, struct
from millrace.functions.text import to_keyword
from millrace.functions.times import from_epoch
from millrace.operators.decoding import (
    DOCUMENT,
    Field,
    parse_json,
    read_fields,
    read_object,
)
from millrace.operators.projection import extend, project, summarize
from millrace.operators.routing import route_by_condition
from millrace.operators.serving import document_id
from millrace.operators.windows import WINDOW, merge_counts, window_counts
from millrace.sinks.tables import KeyedTable, UpdatedTable
from millrace.sinks.topics import to_records
from millrace.sources.files import AVRO
from millrace.sources.tables import Tables
from millrace.streaming.job import Job, Workspace

TYPED_TOPIC = "wikipedia-recent-changes-avro.v1"

# Fields of a typed change. Excludes the feed's schema URI, script path and log details.
CHANGE_FIELDS = (
    Field("id", "bigint"),
    Field("type"),
    Field("namespace", "int"),
    Field("title"),
    Field("comment"),
    Field("parsedcomment"),
    Field("timestamp", "bigint"),
    Field("user"),
    Field("bot", "boolean"),
    Field("server_url"),
    Field("server_name"),
    Field("wiki"),
)
META_FIELDS = (
    Field("uri"),
    Field("request_id"),
    Field("id"),
    Field("dt", "timestamp"),
    Field("domain"),
    Field("stream"),
)
LENGTH_FIELDS = (Field("old", "bigint"), Field("new", "bigint"))
TYPED_CHANGE_COLUMNS = {
    **read_fields(CHANGE_FIELDS),
    "meta": read_object(META_FIELDS, "meta"),
    "length": read_object(LENGTH_FIELDS, "length"),
}

EDIT_ROUTES = {"bot": "bot", "human": "NOT bot"}
EDIT_TOPIC = "concat('wiki_', route, '_edits')"

_USER = DOCUMENT.string("user")
_TITLE = DOCUMENT.string("title")
_DOMAIN = DOCUMENT.string("meta.domain")
_PAGE = DOCUMENT.string("meta.uri")

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def changes(frames_df: DataFrame) -> DataFrame:
    """Return the message frames whose payload is a JSON object, parsed for ``DOCUMENT``."""
    messages_df = frames_df.filter("event_name = 'message'")
    return parse_json(messages_df, "event_data").filter(DOCUMENT.is_object())


def wiki_frame_ingest(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish well-formed messages unchanged, keyed by server name."""
    with Job(spark, data, workspace, "wiki_frame_ingest") as job:
        records_df = to_records(
            changes(job.raw_stream("wiki_frames")),
            ["frame_id"],
            topic="'wiki_recent_changes'",
            key=DOCUMENT.string("server_name"),
            value="event_data",
        )
        topics = job.publish(records_df)
    return topics.published().drop("topic")


def wiki_typed_changes(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the changes as nested Avro records, and return their main fields flattened."""
    change_struct = struct(**TYPED_CHANGE_COLUMNS)
    with Job(spark, data, workspace, "wiki_typed_changes") as job:
        parsed_df = changes(job.raw_stream("wiki_frames"))
        records_df = to_records(
            parsed_df, ["frame_id"], topic=literal(TYPED_TOPIC), value=change_struct
        )
        topics = job.publish(records_df, AVRO)
    field_paths = {
        "change_id": "id",
        "change_type": "type",
        "namespace": "namespace",
        "title": "title",
        "comment": "comment",
        "user_name": "user",
        "bot": "bot",
        "epoch_s": "timestamp",
        "server_name": "server_name",
        "wiki": "wiki",
        "domain": "meta.domain",
        "uri": "meta.uri",
        "event_uuid": "meta.id",
        "event_time": "meta.dt",
        "length_old": "length.old",
        "length_new": "length.new",
    }
    columns = {name: f"msg_value.{path}" for name, path in field_paths.items()}
    return project(topics.published(), "frame_id", **columns)


def wiki_change_documents(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the changes as search documents, converting epoch seconds to timestamps."""
    with Job(spark, data, workspace, "wiki_change_documents") as job:
        index = UpdatedTable(job.folder / "documents", ["doc_id"])
        documents_df = project(
            changes(job.raw_stream("wiki_frames")),
            doc_id=document_id(TYPED_TOPIC, "0", "frame_id"),
            changed_at=from_epoch(DOCUMENT.integer("timestamp"), "seconds"),
            title=_TITLE,
            user_name=_USER,
            comment_keyword=to_keyword(DOCUMENT.string("comment")),
            document="event_data",
        )
        job.each_batch(documents_df, index.replace)
    return index.read().drop("batch_id")


def wiki_byte_changes(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the byte delta of each edit, routing bot and human edits to separate topics."""
    old_len = DOCUMENT.integer("length.old")
    new_len = DOCUMENT.integer("length.new")
    with Job(spark, data, workspace, "wiki_byte_changes") as job:
        parsed_df = changes(job.raw_stream("wiki_frames"))
        edits_df = extend(
            parsed_df.filter(f"{old_len} IS NOT NULL AND {new_len} IS NOT NULL"),
            bot=DOCUMENT.boolean("bot"),
        )
        edit_struct = struct(
            user_name=_USER,
            title=_TITLE,
            domain=_DOMAIN,
            byte_change=f"try_subtract({new_len}, {old_len})",
        )
        records_df = to_records(
            route_by_condition(edits_df, EDIT_ROUTES),
            ["frame_id", "route"],
            topic=EDIT_TOPIC,
            value=edit_struct,
        )
        topics = job.publish(records_df)
    return topics.published().selectExpr("frame_id", "route", "msg_value.*")


def wiki_repeat_editors(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    domain: str = "commons.wiki.example",
    size: timedelta = timedelta(seconds=300),
) -> DataFrame:
    """Find users who change the same page of a wiki more than once within a window.

    There are nearly as many groups as changes, and the windows never close, so counts are
    accumulated in the sink table rather than in streaming state.
    """
    keys = ["user_name", "uri"]
    with Job(spark, data, workspace, "wiki_repeat_editors") as job:
        table = KeyedTable(
            job.folder / "counts", lambda df: merge_counts(df, [*WINDOW, *keys])
        )

        def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
            counts_df = window_counts(batch_df, "unix_millis(received_at)", keys, size)
            table.upsert_merged(counts_df, batch_id)

        frames_df = job.raw_stream("wiki_frames").filter(
            may_contain_string("event_data", [domain])
        )
        changes_df = changes(frames_df).filter(f"{_DOMAIN} = {literal(domain)}")
        job.each_batch(
            project(changes_df, "received_at", user_name=_USER, uri=_PAGE).dropna(),
            upsert_counts,
        )
    return project(table.read().filter("nof > 1"), "win_start", *keys, n_changes="nof")


def wiki_distinct_editors(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate distinct editors and pages per wiki and hour using bounded-size HLL sketches."""
    keys = ("domain", "hour_start")

    def merge_sketches(df: DataFrame) -> DataFrame:
        sketches = {name: f"hll_union_agg({name})" for name in ("editors", "pages")}
        return summarize(df, *keys, n_changes="sum(n_changes)", **sketches)

    with Job(spark, data, workspace, "wiki_distinct_editors") as job:
        table = KeyedTable(job.folder / "sketches", merge_sketches)

        def upsert_sketches(batch_df: DataFrame, batch_id: int) -> None:
            # HLL sketches ignore empty strings, so prefix every value.
            sketches = {
                name: f"hll_sketch_agg(concat('=', {name}), {_SKETCH_BITS})"
                for name in ("editors", "pages")
            }
            table.upsert_merged(
                summarize(batch_df, *keys, n_changes="count(*)", **sketches), batch_id
            )

        edits_df = project(
            changes(job.raw_stream("wiki_frames")),
            domain=_DOMAIN,
            hour_start="date_trunc('hour', received_at)",
            editors=_USER,
            pages=_PAGE,
        )
        job.each_batch(edits_df.filter("domain IS NOT NULL"), upsert_sketches)
    return project(
        table.read(),
        *keys,
        "n_changes",
        n_editors="hll_sketch_estimate(editors)",
        n_pages="hll_sketch_estimate(pages)",
    )
