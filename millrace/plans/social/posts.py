"""Post jobs: text, entity and hashtag extraction, and search indexing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json import Json
from millrace.functions.sql import case_when, struct
from millrace.functions.text import substring_by_bytes, find_keywords, to_keyword
from millrace.operators.changelog import get_top_n_rows
from millrace.operators.decoding import DOCUMENT, NOT_JSON_OBJECT, parse_json, rejection
from millrace.operators.projection import compute_once, extend, project, summarize
from millrace.operators.serving import document_id
from millrace.operators.windows import histogram
from millrace.plans.social.firehose import (
    ACCOUNT,
    CONTENT_PATH,
    IS_POST,
    OPERATION,
    POST_COLLECTION,
    RECORD_KEY,
    parse_created_posts,
    parse_posts,
)
from millrace.sinks.tables import UpdatedTable
from millrace.sinks.topics import LOG_POSITION, to_records
from millrace.sources.files import AVRO
from millrace.sources.tables import Tables, read_raw_table
from millrace.streaming.job import Job, Workspace

_TEXT = DOCUMENT.string(f"{CONTENT_PATH}.text")
_CAPTURE_TIME = DOCUMENT.typed("capture_time", "timestamp")
_FACET, _FEATURE = Json("facet"), Json("feature")


def social_post_documents(
    spark: SparkSession, data: Tables, workspace: Workspace | None = None
) -> DataFrame:
    """Index posts as search documents with stable IDs, and quarantine malformed messages."""
    is_not_object = f"NOT {DOCUMENT.is_object()}"
    rejection_rules = [
        (is_not_object, NOT_JSON_OBJECT),
        (
            f"{_CAPTURE_TIME} IS NULL AND {DOCUMENT.is_present('capture_time')}",
            rejection("bad_timestamp", "capture_time is not an ISO 8601 instant"),
        ),
    ]
    with Job(spark, data, workspace, "social_post_documents") as job:
        index = UpdatedTable(job.folder / "documents", ["doc_id"])
        messages = parse_json(
            job.raw_stream("social_feed").filter("payload IS NOT NULL"), "payload"
        )
        documents = project(
            messages.filter(f"{IS_POST} OR {is_not_object}"),
            "payload",
            doc_id=document_id(POST_COLLECTION, *LOG_POSITION),
            capture_time=_CAPTURE_TIME,
            did=ACCOUNT,
            operation=OPERATION,
            post_text=_TEXT,
            text_keyword=to_keyword(_TEXT),
            document="payload",
            rejection=case_when(rejection_rules),
        )
        job.each_accepted_batch(documents, index.replace, raw="payload")
    return index.read().drop("batch_id")


def social_post_texts(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the author, text and first listed language of each post."""
    return project(
        parse_posts(read_raw_table(spark, data, "social_feed")),
        *LOG_POSITION,
        did=ACCOUNT,
        post_text=_TEXT,
        first_lang=DOCUMENT.string(f"{CONTENT_PATH}.langs[0]"),
    )


def _explode_facet_features(
    parsed_posts: DataFrame, *columns: str, **derived_columns: str
) -> DataFrame:
    """Explode posts into one row per ``feature`` of each ``facet`` (an annotated text span)."""
    facets_expr = f"posexplode({DOCUMENT.elements(f'{CONTENT_PATH}.facets')}) AS (facet_index, facet)"
    features_expr = (
        f"posexplode({_FACET.elements('features')}) AS (feature_index, feature)"
    )
    projected_df = project(parsed_posts, DOCUMENT.column, *columns, **derived_columns)
    return projected_df.selectExpr("*", facets_expr).selectExpr("*", features_expr)


def social_post_entities(spark: SparkSession, data: Tables) -> DataFrame:
    """Return one row per tag, link and mention in a post, with the text span it annotates."""
    parsed_posts = parse_posts(read_raw_table(spark, data, "social_feed"))
    start, end = (
        _FACET.integer(f"index.{bound}", "int") for bound in ("byteStart", "byteEnd")
    )
    return project(
        _explode_facet_features(parsed_posts, *LOG_POSITION, post_text=_TEXT),
        *LOG_POSITION,
        facet_no="facet_index + 1",
        feature_no="feature_index + 1",
        kind=f"substring_index({_FEATURE.string('$type')}, '#', -1)",
        entity=f"coalesce({', '.join(map(_FEATURE.string, ('tag', 'uri', 'did')))})",
        byte_start=start,
        byte_end=end,
        span_text=substring_by_bytes("post_text", "byte_start", "byte_end"),
    )


def social_keyword_stream(
    spark: SparkSession,
    data: Tables,
    workspace: Workspace | None = None,
    *,
    keywords: Sequence[str] = ("freight", "harbour"),
) -> DataFrame:
    """Publish new posts that contain any of ``keywords`` as Avro records."""
    with Job(spark, data, workspace, "social_keyword_stream") as job:
        posts = extend(
            parse_created_posts(job.raw_stream("social_feed")), post_text=_TEXT
        )
        annotated_posts = compute_once(
            posts, "found", find_keywords("post_text", keywords)
        )
        records = to_records(
            extend(annotated_posts.filter("size(found) > 0"), did=ACCOUNT),
            LOG_POSITION,
            topic="'tracked_posts'",
            key="did",
            value=struct(
                "did", keywords="array_join(found, ',')", post_text="post_text"
            ),
        )
        topics = job.publish(records, AVRO)
    return topics.published().selectExpr(*LOG_POSITION, "msg_value.*")


def social_post_histogram(
    spark: SparkSession,
    data: Tables,
    *,
    now: datetime = datetime(2024, 10, 28, 14, 30),
    look_back: timedelta = timedelta(hours=1),
    bucket: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Count posts per capture-time bucket over the ``look_back`` window ending at ``now``."""
    capture_times = project(
        parse_posts(read_raw_table(spark, data, "social_feed")), captured=_CAPTURE_TIME
    )
    return histogram(capture_times, "captured", now - look_back, now, bucket, "n_posts")


def social_top_hashtags(
    spark: SparkSession, data: Tables, *, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hashtags per hour by distinct post count, ignoring case."""
    features = _explode_facet_features(
        parse_created_posts(read_raw_table(spark, data, "social_feed")),
        hour_start="date_trunc('hour', record_ts)",
        did=ACCOUNT,
        rkey=RECORD_KEY,
    )
    post_tags = project(
        features, "hour_start", "did", "rkey", tag=f"lower({_FEATURE.string('tag')})"
    )
    valid_tags = post_tags.filter("tag != '' AND did IS NOT NULL AND rkey IS NOT NULL")
    counts = summarize(valid_tags.distinct(), "hour_start", "tag", n_posts="count(*)")
    ranked_df = get_top_n_rows(
        counts, ["hour_start"], ["n_posts DESC", "tag"], top_n, "tag_rank"
    )
    return ranked_df.selectExpr("hour_start", "tag_rank", "tag", "n_posts")
