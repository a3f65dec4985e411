"""Quality filtering by weak supervision.

Each rule is a labeling function that votes for or against a text, or abstains. Rule accuracies are
estimated without labels from corpus-wide agreement, so one unreliable rule cannot reject a text.
"""

from __future__ import annotations

import functools
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import GOLDEN_RATIO_64, row_indices
from millrace.llm.frames import with_arrow_columns, sanitize_text
from millrace.llm.learning import sigmoid
from millrace.llm.words import Words, ngram_hashes, to_utf8_bytes, ngram_starts
from millrace.storage import store

AGAINST, ABSTAIN, FOR = 0, 1, 2

# Byte values counted by each metric. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - {*string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
}
_WORD_METRICS = (
    "n_words",
    "n_repeat_words",
    "n_doubled_words",
    "n_plain_words",
    "n_short_words",
)
METRICS = (*_WORD_METRICS, *_COUNTED_BYTES, "n_lines", "n_dup_lines")

_REPEAT_NGRAM_SIZE = 3
_IS_LETTER = np.array([code >= 0x80 or chr(code).isalpha() for code in range(256)])
# Fitting collects up to 3 ** _MAX_RULES distinct vote patterns to the driver.
_MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labeling function based on a SQL expression over the metrics. Votes ``FOR`` at ``good`` or
    better and ``AGAINST`` at ``bad`` or worse. Abstains in between and on null."""

    name: str
    value: str
    good: float
    bad: float

    def vote(self) -> Column:
        severity = (F.expr(self.value) - self.good) / (self.bad - self.good)
        return (
            F.when(severity >= 1, AGAINST).when(severity <= 0, FOR).otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.1, bad=0.3),
    Rule("digits", "try_divide(n_digits, word_chars)", good=0.05, bad=0.25),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", good=0.03, bad=0.2),
    Rule("plain_words", "try_divide(n_plain_words, n_words)", good=0.7, bad=0.55),
    Rule("short_words", "try_divide(n_short_words, n_words)", good=0.15, bad=0.05),
    Rule(
        "word_length", "abs(try_divide(word_chars, n_words) - 6.5)", good=2.5, bad=3.5
    ),
    Rule("doubled_words", "try_divide(n_doubled_words, n_words)", good=0.05, bad=0.2),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.5),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines - 1)", good=0.1, bad=0.3),
)


def _compute_line_metrics(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_ngram_mask(word_keys: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    starts, _ = ngram_starts(word_counts, _REPEAT_NGRAM_SIZE)
    hashes = ngram_hashes(word_keys, _REPEAT_NGRAM_SIZE)[starts]
    order = np.argsort(hashes)
    dup_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
    mask = np.zeros(len(word_keys), bool)
    mask[
        starts[order[np.append(dup_idx, dup_idx + 1)], None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return mask


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    encoded = to_utf8_bytes(texts)
    words = Words.of(encoded)
    row_ids = row_indices(words.counts)
    # Salt the hashes with the row index so that words only match within the same text.
    keys = words.hashes() + row_ids.astype(np.uint64) * GOLDEN_RATIO_64
    doubled = np.flatnonzero(keys[1:] == keys[:-1])
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.starts + words.lengths - 1]
    plain = _IS_LETTER[first_bytes] & _IS_LETTER[last_bytes]
    selectors = (
        _repeated_ngram_mask(keys, words.counts),
        doubled,
        plain,
        plain & (words.lengths <= 3),
    )
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )
    return [
        words.counts,
        *(
            np.bincount(row_ids[selector], minlength=len(encoded))
            for selector in selectors
        ),
        *(
            histograms[:, list(byte_values)].sum(axis=1)
            for byte_values in _COUNTED_BYTES.values()
        ),
        *zip(*map(_compute_line_metrics, encoded)),
    ]


def add_quality_metrics(docs_df: DataFrame, text: str = "text") -> DataFrame:
    """Add a count column for each metric in ``METRICS``. All are 0 for null or empty text.

    Words are split on ASCII whitespace. A word is repeated if it belongs to a trigram that occurs
    more than once, doubled if it equals the next word, plain if it starts and ends with a letter,
    and short if it is plain and at most three bytes long. Blank lines are not counted.
    """
    return with_arrow_columns(
        docs_df,
        sanitize_text(text),
        ", ".join(f"{m} bigint" for m in METRICS),
        _compute_metrics,
    )


@dataclass(frozen=True)
class LabelModel:
    """A generative model of rule votes.

    ``chances[c, r, v]`` is the probability that rule r casts vote v given class c (0 bad, 1 good).
    """

    rules: Sequence[Rule]
    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(cls, metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Fit by expectation-maximisation on vote pattern counts aggregated over all rows."""
        if not 0 < len(rules) <= _MAX_RULES:
            raise ValueError(f"between 1 and {_MAX_RULES} rules are needed")
        patterns = (
            metrics_df.groupBy(*(rule.vote() for rule in rules)).count().collect()
        )
        pattern_matrix = np.array(sorted(patterns), np.int64).reshape(
            -1, len(rules) + 1
        )
        one_hot_votes = np.eye(3)[pattern_matrix[:, :-1]]
        counts = pattern_matrix[:, -1]
        # Pseudo-counts assume that rules are better than chance when there is little data.
        prior = np.array([[[2.0, 1.0, 1.0]], [[0.1, 1.0, 3.0]]])
        posterior = 0.25 ** one_hot_votes[:, :, AGAINST].sum(axis=1)
        for _ in range(500):
            class_counts = np.stack([1 - posterior, posterior]) * counts
            vote_counts = np.einsum("cp,prv->crv", class_counts, one_hot_votes) + prior
            p_good = (class_counts[1].sum() + 1) / (counts.sum() + 2)
            model = cls(
                rules,
                float(p_good),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            evidence = np.einsum("prv,rv->p", one_hot_votes, model._vote_log_odds)
            prev_posterior = posterior
            posterior = sigmoid(model._prior_log_odds + evidence)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    @property
    def _prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def _vote_log_odds(self) -> np.ndarray:
        return np.log(self.chances[1] / self.chances[0])

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        bad = self.chances[0] * (1 - self.good_share)
        good = self.chances[1] * self.good_share
        correct = good[:, FOR] + bad[:, AGAINST]
        wrong = good[:, AGAINST] + bad[:, FOR]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + wrong)).tolist(),
            )
        )

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its metric columns."""
        terms = (
            F.lit(weights.tolist())[rule.vote()]
            for rule, weights in zip(self.rules, self._vote_log_odds)
        )
        return 1 / (
            1
            + F.exp(-functools.reduce(operator.add, terms, F.lit(self._prior_log_odds)))
        )


def score_by_rules(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the metrics, ``quality_probability`` and ``rules_against`` (rule names).

    Produces one row per row of ``docs_df(doc_id, text)``, including duplicates and null ids;
    other columns are ignored. All rules abstain on a text without words. The texts are read once,
    and only their metrics are materialised.
    """
    metrics_df = store(
        add_quality_metrics(docs_df.select("doc_id", "text")).drop("text"), "measures"
    )
    failed_rules = (F.when(rule.vote() == AGAINST, rule.name) for rule in rules)
    return metrics_df.withColumns(
        {
            "quality_probability": LabelModel.fit(metrics_df, rules).probability(),
            "rules_against": F.concat_ws(",", *failed_rules),
        }
    )
