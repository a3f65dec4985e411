import itertools
import random

import numpy as np
import pytest

from millrace.llm import frames
from millrace.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from millrace.llm.setsketch import SetSketch
from millrace.storage import store
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    connected_component_ids,
    with_conflicting_columns,
)
from tests.support import create_df, rows

SKETCH = SetSketch()


def sketches(*sets):
    return SKETCH.sketch(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


def test_sketches_are_mergeable_and_batch_independent():
    elements = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    small, large, union, empty = sketches(
        elements[:3], elements[2:], elements, elements[:0]
    )
    assert (SKETCH.merge(small, large) == union).all() and not empty.any()
    assert (sketches(elements[:3])[0] == small).all() and small.all()


@pytest.mark.parametrize(
    ("only_one", "shared", "only_other"), [(1, 8, 1), (0, 850, 150), (90, 60, 50)]
)
def test_joint_estimate_is_unbiased_and_no_worse_than_register_matching(
    only_one, shared, only_other
):
    union_size = only_one + shared + only_other
    trials = 400
    unions = np.random.default_rng(1).integers(
        2**64, size=(trials, union_size), dtype=np.uint64
    )
    left_sets = unions[:, : only_one + shared]
    right_sets = unions[:, only_one:]
    sizes = (np.full(trials, side.shape[1]) for side in (left_sets, right_sets))
    joint = SKETCH.compare(sketches(*left_sets), sketches(*right_sets), *sizes)
    jaccard = shared / union_size
    match_rates = joint.equal / SKETCH.registers
    assert (joint.estimate().mean(), match_rates.mean()) == pytest.approx(
        (jaccard,) * 2, abs=0.006
    )
    assert joint.estimate().std() <= 1.02 * match_rates.std()
    assert (
        joint.may_reach(jaccard, 1e-5).all() and not joint.may_reach(0.99, 1e-5).any()
    )


def brute_force_deduplicate(texts, threshold_percent):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    component_ids = connected_component_ids(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n, 1)
        for n in range(len(texts))
    ]


def edge_case_corpus():
    rng = random.Random(5)

    def replace_words(text, num_edits):
        words = text.split()
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = f"new{rng.random()}"
        return " ".join(words)

    base = generate_text(rng, 200)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    near_threshold = [replace_words(base, rng.randint(1, 5)) for _ in range(90)]
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, _: replace_words(text, 2),
        initial=generate_text(rng, 150),
    )
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randint(3, 40))}" for _ in range(60)
    ]
    # Nested sets of 100, 85 and 72 shingles: Jaccard similarity of exactly 85%, and just below it.
    nested = [" ".join(f"w{n}" for n in range(size + 4)) for size in (100, 85, 72)]
    short_texts = [
        "A b",
        "a  B\n",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = [
        base,
        *near_threshold,
        *edit_chain,
        *shared_prefix_texts,
        *nested,
        *short_texts,
        long_text,
        replace_words(long_text, 99),
    ]
    texts += [*EDGE_CASE_TEXTS * 2, *[generate_text(rng, 30)] * 100]
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force(spark):
    texts = edge_case_corpus()
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "group", "digest", "kept"
    )
    assert rows(near_duplicate_groups(docs)) == brute_force_deduplicate(texts, 80)


def test_groups_match_brute_force_on_large_input_code_paths(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    texts = edge_case_corpus()
    groups = near_duplicate_groups(
        documents(spark, texts), 0.85, block_rows=8, links_per_task=60
    )
    assert rows(groups) == brute_force_deduplicate(texts, 85)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    values = [
        (5, "a b"),
        (5, "a b"),
        (7, "A B"),
        (8, None),
        (9, None),
        (None, "a b"),
        (3, "c"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, values).select("text", "doc_id"),
        "kept",
        "a.b",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id") == [(None,), (3,), (5,), (8,), (9,)]


def test_empty_input_returns_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []


@pytest.mark.parametrize("texts_per_id", [1, 100])
def test_duplicate_ids_do_not_cause_self_join_explosion(
    spark, monkeypatch, texts_per_id
):
    rng, row_counts = random.Random(0), []
    texts = [generate_text(rng, 80) for _ in range(texts_per_id)] * (
        100 // texts_per_id
    )
    values = [(doc_id, f"{text} end{doc_id}") for text in texts for doc_id in (3, 4, 5)]

    def store_and_count(df, purpose="stage"):
        row_counts.append((stored_df := store(df, purpose)).count())
        return stored_df

    monkeypatch.setattr("millrace.llm.tiles.store", store_and_count)
    groups = near_duplicate_groups(create_df(spark, DOCUMENT_SCHEMA, values))
    assert rows(groups, "doc_id", "component_id", "n_rows") == [
        (n, 3, 100) for n in (3, 4, 5)
    ]
    bands, _ = SetSketch().bands(0.8, 3e-6)
    assert max(row_counts) <= 3 * texts_per_id * bands
