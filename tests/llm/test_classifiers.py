# The toxic words in this file are synthetic test data.

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.block_max import BlockMaxIndex
from millrace.llm.compression import CompressionClassifier
from millrace.llm.language import LanguageIdentifier
from millrace.llm.sparse import SparseRows
from millrace.llm.toxicity import ToxicityClassifier, count_terms
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

TOXIC_WORDS = ["grobnik", "zarfwit", "Blörg", "snivvet"]


def labels(spark, values):
    return create_df(spark, "doc_id bigint, y int", enumerate(values))


def edge_case_documents(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
    ]
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, records).coalesce(2), "score", "label", "bin"
    )


def to_sparse_rows(dense):
    mask = dense > 0
    return SparseRows(np.nonzero(mask)[1], dense[mask], mask.sum(axis=1))


@pytest.mark.parametrize("block_rows", [1, 7, 500])
def test_block_max_search_matches_brute_force_with_ties(block_rows):
    rng = np.random.default_rng(2)
    vectors, queries = (
        rng.integers(4, size=(n, 30)) * (rng.random((n, 30)) < 0.1) for n in (200, 80)
    )
    actual_ids, scores = BlockMaxIndex(
        to_sparse_rows(vectors * 1.0), block_rows
    ).search(to_sparse_rows(queries * 1.0), 12)
    dot_products = queries @ vectors.T
    expected_ids = np.argsort(-dot_products, axis=1, kind="stable")[:, :12]
    assert (scores == np.take_along_axis(dot_products, expected_ids, axis=1)).all()
    assert (actual_ids == np.where(scores > 0, expected_ids, -1)).all()


def test_block_max_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.arange(1.0, 641.0)[:, None]))
    visited_blocks = []
    original_score_fn = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda q, blocks: visited_blocks.extend(blocks) or original_score_fn(q, blocks),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), 2)[0].tolist() == [
        [639, 638]
    ] and visited_blocks == [9]


def test_detects_toxic_words_in_long_texts_and_returns_evidence(spark):
    rng = random.Random(0)

    def sample_text(is_toxic, num_words=120):
        return f"{generate_text(rng, num_words)} «{'», '.join(rng.sample(TOXIC_WORDS, 2 * is_toxic))}!"

    train_labels = [int(n % 6 == 0) for n in range(400)]
    model = ToxicityClassifier.fit(
        documents(spark, map(sample_text, train_labels)),
        labels(spark, train_labels),
        "y",
    )
    test_df = documents(
        spark, [sample_text(n % 2, 60_000 if n < 2 else 80).upper() for n in range(40)]
    )
    for doc_id, score, evidence in rows(
        model.score(test_df), "doc_id", "score", "evidence"
    ):
        assert abs(score - doc_id % 2) < 0.2
        assert train_labels[evidence[0]["doc_id"]] == doc_id % 2
        similarities = [neighbour["cosine"] for neighbour in evidence]
        assert similarities == sorted(similarities, reverse=True)
    scores = rows(model.score(edge_case_documents(spark)), "score")
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score < 0.1 for (score,) in scores
    )


def test_detects_unseen_inflections_of_toxic_words_by_stem(spark):
    rng = random.Random(0)

    def sample_text(is_toxic, suffixes):
        toxic_words = (
            word + rng.choice(suffixes)
            for word in rng.sample(TOXIC_WORDS, 2 * is_toxic)
        )
        return " ".join([generate_text(rng, 120), *toxic_words])

    train_labels = [int(n % 6 == 0) for n in range(400)]
    train_df = documents(
        spark, [sample_text(label, ["", "s"]) for label in train_labels]
    )
    model = ToxicityClassifier.fit(train_df, labels(spark, train_labels), "y")
    test_df = documents(spark, [sample_text(n % 2, ["ing", "ery"]) for n in range(20)])
    for doc_id, score in rows(model.score(test_df), "doc_id", "score"):
        assert abs(score - doc_id % 2) < 0.3


def test_near_duplicates_do_not_displace_toxic_terms_from_vocabulary(spark):
    rng = random.Random(0)

    def sample_text(is_toxic):
        return " ".join(
            [generate_text(rng, 120), *rng.sample(TOXIC_WORDS, 2 * is_toxic)]
        )

    # Each synthetic word is in more toxic examples than any toxic word: 2.6 million postings total.
    filler = " ".join(map("".join, itertools.product("bcdfghjkq", repeat=5)))
    near_duplicates = [f"{filler} {generate_text(rng, 5)}" for _ in range(45)]
    train_labels = [int(n % 6 == 0) for n in range(400)]
    train_df = documents(spark, [*map(sample_text, train_labels), *near_duplicates])
    model = ToxicityClassifier.fit(
        train_df, labels(spark, train_labels + [1] * len(near_duplicates)), "y"
    )
    test_df = documents(spark, [sample_text(n % 2) for n in range(21)] + [filler])
    for doc_id, score in rows(model.score(test_df), "doc_id", "score"):
        assert abs(score - doc_id % 2) < 0.2
    assert count_terms(pa.array([*TOXIC_WORDS, filler]), model.vocabulary).terms.all()


def test_compression_classifier_detects_low_quality_text(spark):
    rng = random.Random(0)

    def sample_text(is_high_quality, num_words=150):
        clean_text = generate_text(rng, num_words)
        return (
            clean_text
            if is_high_quality
            else rng.choice([clean_text.upper(), clean_text.replace(" ", "$$$ ")])
        )

    train_labels = [int(n % 4 > 0) for n in range(200)]
    model = CompressionClassifier.fit(
        documents(spark, map(sample_text, train_labels)),
        labels(spark, train_labels),
        "y",
    )
    test_texts = [sample_text(n % 2) for n in range(40)] + [
        sample_text(1) + sample_text(0, 50_000),
        sample_text(0) + sample_text(1, 50_000),
    ]
    for doc_id, score in rows(
        model.score(documents(spark, test_texts)), "doc_id", "score"
    ):
        assert abs(score - doc_id % 2) < 0.3
    scores = rows(model.score(edge_case_documents(spark)), "score")
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_distinguishes_prose_with_repeated_phrase_from_pure_repetition(spark):
    rng = random.Random(0)

    def sample_text(is_high_quality, n):
        if not is_high_quality:
            return "".join(f"{word} " * 5 for word in generate_text(rng, 60).split())
        return generate_text(rng, 200) + f" {generate_text(rng, 4)}." * (
            150 if n % 10 == 1 else 0
        )

    train_labels = [int(n % 4 > 0) for n in range(400)]
    train_df = documents(spark, map(sample_text, train_labels, range(400)))
    model = CompressionClassifier.fit(train_df, labels(spark, train_labels), "y")
    test_df = documents(spark, [sample_text(n % 2, 1) for n in range(40)])
    for doc_id, score in rows(model.score(test_df), "doc_id", "score"):
        assert abs(score - doc_id % 2) < 0.3


@pytest.mark.parametrize("classifier", [ToxicityClassifier, CompressionClassifier])
@pytest.mark.parametrize(
    ("marks", "low", "high"), [([], 0.5, 0.5), ([1] * 8, 0.99, 1), ([0, 1, None], 0, 1)]
)
def test_classifiers_handle_few_or_no_labels(spark, classifier, marks, low, high):
    docs_df = edge_case_documents(spark)
    model = classifier.fit(docs_df, labels(spark, marks), "y")
    assert all(low <= score <= high for (score,) in rows(model.score(docs_df), "score"))
    assert rows(model.score(documents(spark, []))) == []


def test_identifies_known_languages_and_rejects_unknown_languages(spark):
    rng = random.Random(0)

    def sample_text(lang):
        # One language uses two scripts, which a single centroid would represent poorly.
        return generate_text(
            rng,
            rng.choice([5, 40, 200]),
            lang if lang == "bb" else rng.choice(["aa", "cc"]),
        )

    train_rows = [(sample_text(lang), lang) for lang in ["aa", "bb"] * 80] + [
        (None, "xx"),
        ("abc", None),
    ]
    model = LanguageIdentifier.fit(
        with_conflicting_columns(
            create_df(spark, "text string, lang string", train_rows), "size"
        )
    )
    assert model.languages.count("aa") > 1 and set(model.languages) == {"aa", "bb"}

    langs = ["aa", "bb"] * 20
    test_texts = [
        *map(sample_text, langs),
        generate_text(rng, 50) + generate_text(rng, 300_000, "bb"),
    ]
    actual = rows(
        model.identify(documents(spark, test_texts)), "doc_id", "lang_pred", "rejected"
    )
    assert actual == [(n, lang, False) for n, lang in enumerate([*langs, "bb"])]

    unknown_lang_df = documents(
        spark, ["αυτό είναι ένα κείμενο " * 9, "漢字", "qxj vvyq jjxq fqyx " * 9]
    )
    assert set(
        rows(model.identify(unknown_lang_df), "lang_pred != 'und'", "rejected")
    ) == {(True, True)}
    for sample_text, lang, score in rows(
        model.identify(edge_case_documents(spark)), "text", "lang_pred", "score"
    ):
        assert (lang != "und") == any(
            map(str.isalpha, sample_text or "")
        ) and 0 <= score <= 1


def test_language_is_undetermined_without_training_data(spark):
    model = LanguageIdentifier.fit(create_df(spark, "text string, lang string", []))
    actual = rows(
        model.identify(documents(spark, ["words", "123"])),
        "lang_pred",
        "score",
        "rejected",
    )
    assert actual == [("und", 0, False), ("und", 0, True)]
