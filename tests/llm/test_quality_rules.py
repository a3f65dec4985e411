import random
import re
from collections import Counter

import numpy as np
import pytest

from millrace.llm.quality_rules import (
    LabelModel,
    Rule,
    score_by_rules,
    add_quality_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_metrics_brute_force(text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A",
        "é",
        "😀",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<|>",
        "\u00a0",
        "\x1f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y z",
        "x y z",
        generate_text(rng, 250_000),
    ]
    actual = rows(
        add_quality_metrics(
            with_conflicting_columns(documents(spark, texts), "n_words")
        ),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == [
        (n, *compute_metrics_brute_force(text)) for n, text in enumerate(texts)
    ]


def test_label_model_learns_accuracies_without_labels_and_downweights_noisy_rules(
    spark,
):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.8, 0.6, 0.55])
    true_labels = rng.random(20_000) < 0.7
    votes = np.where(
        (rng.random((20_000, 5)) < accuracies) == true_labels[:, None], 1, -1
    )
    votes *= rng.random(votes.shape) < 0.85
    votes_df = create_df(
        spark,
        "good int, a int, b int, c int, d int, e int",
        np.c_[true_labels, votes].tolist(),
    )
    model = LabelModel.fit(
        votes_df, [Rule(name, name, good=1, bad=-1) for name in "abcde"]
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    [(model_accuracy,)] = rows(
        votes_df.withColumn("p", model.probability()), "avg(int(int(p >= 0.5) = good))"
    )
    assert (
        model_accuracy > 0.94 > 0.6 > np.mean((votes >= 0).all(axis=1) == true_labels)
    )


def test_quality_scores_separate_prose_from_low_quality_text(spark):
    rng = random.Random(0)
    clean = [generate_text(rng, 120) for _ in range(300)]
    low_quality = [text.replace(" ", "### ") for text in clean[:15]]
    low_quality += [text.upper().replace(" ", "!! ") for text in clean[:15]] + [
        "tako " * 90
    ] * 15
    scored_df = score_by_rules(documents(spark, clean + low_quality + EDGE_CASE_TEXTS))
    probabilities = [p for _, p in rows(scored_df, "doc_id", "quality_probability")]
    assert min(probabilities[:300]) > 0.5 > max(probabilities[300:345])
    assert all(0 <= p <= 1 for p in probabilities[345:])
    assert rows(score_by_rules(documents(spark, []))) == []
