"""Graph jobs over account relationships and reply threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import case_when, literal
from millrace.operators.changelog import LOG_ORDER, get_first_rows, get_latest_rows
from millrace.operators.decoding import DOCUMENT, parse_json
from millrace.operators.graph import NodePattern, compute_depths, match_edges
from millrace.operators.joins import prepare_lookup_table
from millrace.operators.projection import project, summarize
from millrace.plans.social.firehose import (
    ACCOUNT,
    BLOCK_COLLECTION,
    COLLECTION,
    CONTENT_PATH,
    FOLLOW_COLLECTION,
    OPERATION,
    POST_COLLECTION,
    PROFILE_COLLECTION,
    RECORD_KEY,
    parse_created_posts,
)
from millrace.sources.tables import Tables, read_raw_table
from millrace.storage import store

EDGE_TYPES = {FOLLOW_COLLECTION: "FOLLOWS", BLOCK_COLLECTION: "BLOCKS"}


def _get_current_records(feed: DataFrame) -> DataFrame:
    """Return the latest version of each account's records, excluding deleted records."""
    key_columns = ["did", "collection", "rkey"]
    messages = project(
        parse_json(feed, "payload"),
        *LOG_ORDER,
        did=ACCOUNT,
        collection=COLLECTION,
        rkey=RECORD_KEY,
        time_us=DOCUMENT.integer("record.time_us"),
        is_deleted=f"{OPERATION} <=> 'delete'",
        subject=DOCUMENT.string(f"{CONTENT_PATH}.subject"),
        display_name=DOCUMENT.string(f"{CONTENT_PATH}.displayName"),
    )
    latest_df = get_latest_rows(
        messages.dropna(subset=key_columns), key_columns, ["time_us", *LOG_ORDER]
    )
    return latest_df.filter("NOT is_deleted").selectExpr(
        *key_columns, "subject", "display_name"
    )


def build_account_graph(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the nodes and edges of the account graph.

    Accounts with a post are labelled ``Author``. ``display_name`` comes from the account's profile.
    """
    current_records = store(_get_current_records(feed), "entries")
    edge_type = case_when(
        (f"collection = {literal(collection)}", literal(name))
        for collection, name in EDGE_TYPES.items()
    )
    edges = project(
        current_records, source_id="did", target_id="subject", edge_type=edge_type
    ).dropna()
    account_refs = current_records.unionByName(
        project(edges, did="target_id"), allowMissingColumns=True
    )
    is_own_profile = f"collection = {literal(PROFILE_COLLECTION)} AND rkey = 'self'"
    has_posts = f"any(collection = {literal(POST_COLLECTION)})"
    nodes = summarize(
        account_refs,
        "did AS id",
        labels=f"if({has_posts}, array('Account', 'Author'), array('Account'))",
        display_name=f"max(display_name) FILTER (WHERE {is_own_profile})",
    )
    return prepare_lookup_table(nodes), edges


def social_follow_match(
    spark: SparkSession,
    data: Tables,
    *,
    source_label: str = "Author",
    edge_type: str = "FOLLOWS",
    target_label: str = "Account",
    target_filter: str = "display_name != ''",
) -> DataFrame:
    """Match a one-hop pattern in the account graph.

    By default, matches authors who follow accounts with a display name. Registers the graph as
    the temporary views ``social_nodes`` and ``social_edges``.
    """
    nodes, edges = build_account_graph(read_raw_table(spark, data, "social_feed"))
    nodes.createOrReplaceTempView("social_nodes")
    edges.createOrReplaceTempView("social_edges")
    source = NodePattern(source_label)
    target = NodePattern(target_label, target_filter)
    return project(
        match_edges(nodes, edges, source, edge_type, target),
        follower="source.id",
        followee="target.id",
        followee_name="target.display_name",
        n_edges="n_edges",
    )


def social_reply_threads(spark: SparkSession, data: Tables) -> DataFrame:
    """Return each post's depth in its thread and whether all its ancestors are in the feed."""
    created_posts = project(
        parse_created_posts(read_raw_table(spark, data, "social_feed")),
        *LOG_ORDER,
        id=f"concat('at://', {ACCOUNT}, '/{POST_COLLECTION}/', {RECORD_KEY})",
        parent=DOCUMENT.string(f"{CONTENT_PATH}.reply.parent.uri"),
    )
    parent_links = get_first_rows(created_posts.filter("id IS NOT NULL"), ["id"])
    return project(
        compute_depths(parent_links),
        uri="id",
        depth="int(depth)",
        is_complete="is_complete",
    )
