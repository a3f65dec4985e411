import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.components import connected_components
from millrace.llm.frames import (
    iter_adjacent_groups,
    with_arrow_columns,
    filter_documents,
    sanitize_text,
)
from millrace.llm.learning import (
    Calibration,
    in_fold,
    sample_labelled_examples,
    sample_texts,
    sigmoid,
)
from millrace.llm.words import Words
from tests.llm.corpus import (
    documents,
    connected_component_ids,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary(max_size=80) | st.text("a\0 \n", max_size=120).map(str.encode))
)
def test_word_hashes_match_iff_words_are_equal(texts):
    texts += [
        b"a" * size + suffix
        for size in (7, 8, 47, 48, 49)
        for suffix in (b"", b"\0", b"b")
    ] * 2
    words = Words.of(texts)
    expected = [word for text in texts for word in text.split()]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_groups_are_not_split_at_batch_boundaries():
    batches = [pa.record_batch({"k": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [g["k"].to_pylist() for g in iter_adjacent_groups(batches, ["k"])] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]


def test_filter_evaluates_udf_once_without_shuffle_and_preserves_columns(spark):
    def add_text_size(docs):
        return with_arrow_columns(
            docs,
            sanitize_text("text"),
            "size int",
            lambda texts: [[len(text.as_py()) for text in texts]],
        )

    docs = with_conflicting_columns(
        documents(spark, ["long", "no", None]), "size", "a.b"
    )
    filtered_df = filter_documents(docs, add_text_size, "size > 2 AND size < 9")
    assert filtered_df.dtypes == docs.dtypes and rows(
        filtered_df, "doc_id", "size.k"
    ) == [(0, 1)]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(filtered_df)
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert rows(add_text_size(invalid_utf8_df), "size") == [(2,)]


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_handles_paths_stars_and_duplicate_edges(
    spark, links_per_task
):
    path = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:]),
        *((2**62, leaf) for leaf in range(500, 700)),
        (801, 800),
    ] * 2
    edges_df = create_df(spark, "a bigint, b bigint", [*edges, (900, 900)])
    expected = connected_component_ids(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert rows(connected_components(edges_df, links_per_task)) == sorted(
        expected.items()
    )


def test_folds_are_assigned_by_id_checksum(spark):
    fold_df = spark.range(-20, 20).filter(in_fold("id", 4, 2))
    assert rows(fold_df) == [
        (n,) for n in range(-20, 20) if zlib.crc32(str(n).encode()) % 4 == 2
    ]


def test_sampling_respects_row_and_byte_limits_with_many_duplicates(spark):
    texts_df = spark.range(9000).selectExpr(
        "if(id < 20, 'rare', 'common') AS kind",
        "if(id > 6000, 'copy', string(id)) AS text",
    )
    for max_rows, max_bytes in ((300, 10**6), (10**6, 1200)):
        sample_df = sample_texts(texts_df, "kind", max_rows, max_bytes)
        common_texts = [text for kind, text in rows(sample_df) if kind == "common"]
        assert (
            250 < len(common_texts) <= max_rows
            and len("".join(common_texts)) <= max_bytes
        )
        assert sample_df.filter("kind = 'rare'").count() == 20


def test_examples_are_capped_per_label_and_positive_rate_uses_full_dataset(spark):
    labels = [(n, int(n < 10)) for n in range(100)] + [(None, 1), (3, None), (4, 7)]
    docs = documents(spark, map(str, range(100)))
    labels_df = create_df(spark, "doc_id long, y int", labels)
    examples, positive_rate = sample_labelled_examples(docs, labels_df, "y", 20)
    assert (
        rows(examples.groupBy("label").count()) == [(0, 20), (1, 10)]
        and positive_rate == 0.1
    )


def test_calibration_recovers_coefficients_from_balanced_sample():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60_000, 1))
    labels = rng.random(60_000) < sigmoid(2 * features[:, 0] - 3)
    sample_indices = np.r_[
        np.flatnonzero(labels)[:5000], np.flatnonzero(~labels)[:5000]
    ]
    calibration = Calibration.fit(
        features[sample_indices], labels[sample_indices], labels.mean()
    )
    assert (calibration.slopes[0], calibration.intercept) == pytest.approx(
        (2, -3), abs=0.12
    )


def test_example_sampling_deduplicates_ids_and_respects_limit(spark):
    docs = spark.range(2000).selectExpr("id % 10 AS doc_id", "string(id) AS text")
    examples, positive_rate = sample_labelled_examples(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS y"), "y", 3
    )
    assert rows(examples, "label") == [(0,)] * 3 + [(1,)] * 3 and positive_rate == 0.5
    assert len(set(rows(examples, "doc_id"))) == 6
