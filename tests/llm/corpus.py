"""Small test corpora. All texts, including the addresses and numbers in them, are synthetic."""

import random
from pathlib import Path

import duckdb

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": "ta ko mi ra su ne lo pi".split(),
    "bb": "sch ung ein berg üt wald ach tz".split(),
    "cc": "да но ми ру ск ой ве жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "\x00 nul \x00",
    "no\u00a0break\u2028here \x1c\x85 e\u0301 İß 😀 漢字",
    "x" * 5000,
    "12 345 ...",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts, num_partitions=2):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts)).coalesce(num_partitions)


def with_conflicting_columns(df, *column_names):
    """Add the named columns with a map type that no operator expects, to test name collisions."""
    return df.selectExpr("*", *(f"map('k', 1) AS `{name}`" for name in column_names))


def query_corpus(folder: str, sql: str):
    """Run a DuckDB query over the corpus tables in ``folder`` and return an Arrow table."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection.sql(sql).to_arrow_table()


def connected_component_ids(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    component_ids = {node_id: node_id for node_id in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
