"""Firehose message parsing, and jobs that process all record types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json import may_contain_string
from millrace.functions.sql import literal
from millrace.operators.decoding import DOCUMENT, parse_json
from millrace.operators.profiling import field_types
from millrace.operators.projection import project
from millrace.operators.routing import route_by_field
from millrace.sinks.topics import LOG_POSITION, to_records
from millrace.sources.tables import Tables, read_raw_table
from millrace.streaming.job import Job, Workspace

# Collection names that identify the network's record types.
POST_COLLECTION = "app.bsky.feed.post"
REPOST_COLLECTION = "app.bsky.feed.repost"
LIKE_COLLECTION = "app.bsky.feed.like"
FOLLOW_COLLECTION = "app.bsky.graph.follow"
BLOCK_COLLECTION = "app.bsky.graph.block"
PROFILE_COLLECTION = "app.bsky.actor.profile"

COLLECTION_PATH = "record.commit.collection"
CONTENT_PATH = "record.commit.record"

ACCOUNT = DOCUMENT.string("record.did")
COLLECTION = DOCUMENT.string(COLLECTION_PATH)
RECORD_KEY = DOCUMENT.string("record.commit.rkey")
OPERATION = DOCUMENT.string("record.commit.operation")

IS_POST = f"{DOCUMENT.text(COLLECTION_PATH)} = {literal(POST_COLLECTION)}"


def parse_posts(feed: DataFrame) -> DataFrame:
    """Return post messages parsed for ``DOCUMENT``. A prefilter avoids parsing most non-posts."""
    return parse_json(
        feed.filter(may_contain_string("payload", [POST_COLLECTION])), "payload"
    ).filter(IS_POST)


def parse_created_posts(feed: DataFrame) -> DataFrame:
    """Return parsed post messages whose operation is ``create``."""
    return parse_posts(feed).filter(f"{OPERATION} = 'create'")


def social_route_collections(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    path: str = COLLECTION_PATH,
    allowed: Sequence[str] = (
        POST_COLLECTION,
        REPOST_COLLECTION,
        LIKE_COLLECTION,
        FOLLOW_COLLECTION,
        PROFILE_COLLECTION,
    ),
) -> DataFrame:
    """Route firehose messages to one topic per allowed record type."""
    with Job(spark, data, workspace, "social_route_collections") as job:
        routed_df = route_by_field(
            job.raw_stream("social_feed"), "payload", path, allowed
        )
        topics = job.publish(
            to_records(routed_df, LOG_POSITION, topic="out_topic", value="payload")
        )
    return project(topics.read(), *LOG_POSITION, out_topic="topic", payload="msg_value")


def social_field_types(spark: SparkSession, data: Tables) -> DataFrame:
    """Profile each field's JSON types per record type to detect mapping type conflicts."""
    messages = parse_json(read_raw_table(spark, data, "social_feed"), "payload")
    contents = project(
        messages.filter(DOCUMENT.is_object(CONTENT_PATH)),
        collection=COLLECTION,
        content=DOCUMENT.text(CONTENT_PATH),
    )
    return field_types(
        contents.filter("collection IS NOT NULL"), ["collection"], "content"
    )
