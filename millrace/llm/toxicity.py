"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

A few words can make a long text toxic, so a search over the full vocabulary would just find
examples on the same topic. The TF-IDF vectors therefore have one dimension per cue (a term that
is significantly more common in toxic examples) and one shared by all other terms. Terms include
words and their stems, so an inflected form counts even if it appears in no example.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    from_list_array,
    offsets,
    row_indices,
    split,
    to_list_array,
)
from millrace.llm.block_max import BlockMaxIndex
from millrace.llm.frames import with_arrow_columns, sanitize_text
from millrace.llm.learning import Calibration, sample_labelled_examples
from millrace.llm.sparse import SparseRows, inverse_document_frequencies
from millrace.llm.words import Words, letters_only

# A cue must be at least this many times as common in toxic examples as in non-toxic ones, with
# a G-test p-value of about 0.0001 or less.
_MIN_LIFT = 4.0
_MIN_G_STATISTIC = 15.0
_CALIBRATION_FOLDS = 5
# Exponent used when weighting a neighbour's vote by cosine similarity.
_SIMILARITY_EXPONENT = 2
# Stems are fixed-length word prefixes, which keeps stemming language-independent.
_STEM_BYTES = 5

_EXAMPLE_ORDER = [("doc_id", "ascending"), ("label", "ascending")]
_NEIGHBOUR_TYPE = "struct<doc_id: bigint, cosine: double, toxic_share: double>"


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and of longer words' stems, and the term count per text."""
    words = Words.of(letters_only(texts))
    long_idx = np.flatnonzero(words.lengths > _STEM_BYTES)
    stem_counts = np.diff(np.searchsorted(long_idx, offsets(words.counts)))
    stems = Words(
        words.data,
        words.starts[long_idx],
        np.full(len(long_idx), _STEM_BYTES),
        stem_counts,
    )
    return (
        np.insert(words.hashes(), long_idx, stems.hashes()).view(np.int64),
        words.counts + stem_counts,
    )


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Count terms per text. Hashes in ``vocabulary`` get term ids from 1; all others get id 0."""
    hashes, counts = _hash_terms(texts)
    vocab_idx = pc.index_in(hashes, value_set=pa.array(vocabulary, pa.int64()))
    terms = vocab_idx.fill_null(-1).to_numpy() + 1
    return SparseRows.tally(
        row_indices(counts), terms, (len(texts), len(vocabulary) + 1)
    )


def _cue_condition(present: list[str], totals: list[int]) -> str:
    """Build the SQL cue predicate for a term in ``present`` of ``totals`` examples per label."""
    absent = [f"({total} - {count})" for count, total in zip(present, totals)]
    # The logarithm is undefined for an empty contingency table cell, so it contributes 0.
    cells = (
        f"coalesce({n} * ln(try_divide({n} * {sum(totals)}, ({' + '.join(row)}) * {total})), 0)"
        for row in (present, absent)
        for n, total in zip(row, totals)
    )
    lift_condition = (
        f"{present[1]} * {totals[0]} >= {_MIN_LIFT}D * {present[0]} * {totals[1]}"
    )
    return f"{lift_condition} AND 2 * ({' + '.join(cells)}) >= {_MIN_G_STATISTIC}D"


def _assign_folds(num_examples: int) -> np.ndarray:
    """Return the calibration fold of each example, assuming they are sorted by id and label."""
    return np.arange(num_examples) % _CALIBRATION_FOLDS


def _find_cues(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all cues and a cue mask over their ``count_terms`` term ids.

    The mask has one row per held-out fold, plus a final row computed from all examples.
    """

    def extract_distinct_terms(texts: pa.Array) -> list[pa.ListArray]:
        term_sets = [np.unique(terms) for terms in split(*_hash_terms(texts))]
        return [
            to_list_array(
                np.concatenate(term_sets), [len(terms) for terms in term_sets]
            )
        ]

    keys = examples.select("doc_id", "label").toArrow().sort_by(_EXAMPLE_ORDER)
    targets = keys["label"].to_numpy()
    folds = _assign_folds(len(keys))
    folds_df = examples.sparkSession.createDataFrame(
        keys.append_column("fold", pa.array(folds))
    )
    counts, conditions = [], []
    for held_out in range(_CALIBRATION_FOLDS + 1):
        names = [f"clean{held_out}", f"toxic{held_out}"]
        for label, name in enumerate(names):
            counts.append(
                F.expr(f"count_if(fold != {held_out} AND label = {label}) AS {name}")
            )
        conditions.append(
            _cue_condition(
                names, np.bincount(targets[folds != held_out], minlength=2).tolist()
            )
        )
    with_folds = examples.join(F.broadcast(folds_df), keys.column_names)
    cues = (
        with_arrow_columns(
            with_folds, F.col("text"), "terms array<bigint>", extract_distinct_terms
        )
        .select("label", "fold", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*counts)
        .selectExpr("term", f"array({', '.join(conditions)}) AS is_cue")
        .filter("array_contains(is_cue, true)")
        .toArrow()
        .sort_by("term")
    )
    is_cue = np.zeros((len(cues) + 1, len(conditions)), bool)
    is_cue[1:] = pc.list_flatten(cues["is_cue"]).to_numpy().reshape(-1, len(conditions))
    return cues["term"].to_numpy(), is_cue.T


def _deduplicate_vectors(vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct vector's first row index, sorted by terms, and the inverse indices."""
    # Big-endian bytes sort in the same order as these numbers and use far less memory than lists.
    keys = [
        (terms.astype(">u4").tobytes(), weights.astype(">f8").tobytes())
        for terms, weights in vectors.each()
    ]
    _, unique_idx, inverse = np.unique(
        np.fromiter(keys, object, len(keys)), return_index=True, return_inverse=True
    )
    return unique_idx, inverse


class ExampleIndex:
    """Cosine similarity index of labelled examples. Examples with equal vectors share one vote."""

    def __init__(
        self,
        counts: SparseRows,
        labels: np.ndarray,
        ids: np.ndarray,
        idf: np.ndarray,
        is_cue: np.ndarray,
    ):
        self._idf, self._is_cue = idf, is_cue
        vectors = self.vectors(counts)
        unique_idx, inverse = _deduplicate_vectors(vectors)
        self._index = BlockMaxIndex(vectors.take(unique_idx))
        # Append a sentinel entry for index -1, which marks a missing neighbour.
        self.ids = np.append(ids[unique_idx], 0)
        self.toxic_shares = np.append(
            np.bincount(inverse, labels) / np.bincount(inverse), 0
        )

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Return unit-length TF-IDF vectors, with all non-cue terms pooled into term 0."""
        pooled = replace(counts, terms=counts.terms * self._is_cue[counts.terms])
        return SparseRows.add([pooled], len(self._idf)).tf_idf(self._idf)

    def nearest(self, counts: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each text's k nearest examples."""
        vectors = self.vectors(counts)
        unique_idx, inverse = _deduplicate_vectors(vectors)
        neighbours, cosines = self._index.search(vectors.take(unique_idx), k)
        return neighbours[inverse], cosines[inverse]

    def votes(self, neighbours: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of toxic votes among each text's neighbours."""
        weights = (cosines > 0) / (1.01 - cosines) ** _SIMILARITY_EXPONENT
        toxic_weight = (weights * self.toxic_shares[neighbours]).sum(
            axis=1, keepdims=True
        )
        return toxic_weight / np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class ToxicityClassifier:
    vocabulary: np.ndarray
    examples: ExampleIndex
    calibration: Calibration
    k: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        k: int = 10,
        max_examples: int = 20_000,
    ) -> ToxicityClassifier:
        """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, <label_col>)``, where 1 is toxic.

        The index is sent to every task. It holds at most ``max_examples`` examples per label with
        all their cues, so its size grows with their text length. The IDF is computed over all
        ``docs``. Scores are calibrated on examples held out from both cue selection and the index.
        With only one class every text gets that class's score; with no labels it gets 0.5.
        """
        sampled, toxic_rate = sample_labelled_examples(
            docs, labels, label_col, max_examples
        )
        vocabulary, is_cue = _find_cues(sampled)

        def vectorize(texts: pa.Array) -> SparseRows:
            return count_terms(texts, vocabulary)

        def vectorize_to_lists(texts: pa.Array) -> list[pa.ListArray]:
            rows = vectorize(texts)
            return [
                to_list_array(rows.terms, rows.counts),
                to_list_array(rows.weights, rows.counts),
            ]

        idf = inverse_document_frequencies(
            docs.select(sanitize_text("text")), vectorize, len(vocabulary) + 1
        )
        counts_df = with_arrow_columns(
            sampled,
            F.col("text"),
            "terms array<bigint>, counts array<int>",
            vectorize_to_lists,
        )
        table = counts_df.drop("text").toArrow().sort_by(_EXAMPLE_ORDER)
        terms, sizes = from_list_array(table["terms"].combine_chunks())
        counts = SparseRows(
            terms, from_list_array(table["counts"].combine_chunks())[0], sizes
        )
        targets = table["label"].to_numpy()
        ids = table["doc_id"].to_numpy()

        votes = np.zeros((len(targets), 1))
        folds = _assign_folds(len(targets))
        for fold in range(_CALIBRATION_FOLDS):
            train = np.flatnonzero(folds != fold)
            test = np.flatnonzero(folds == fold)
            fold_model = ExampleIndex(
                counts.take(train), targets[train], ids[train], idf, is_cue[fold]
            )
            votes[test] = fold_model.votes(*fold_model.nearest(counts.take(test), k))
        examples = ExampleIndex(counts, targets, ids, idf, is_cue[-1])
        return cls(vocabulary, examples, Calibration.fit(votes, targets, toxic_rate), k)

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, and ``evidence``.

        The evidence lists the nearest examples, nearest first, each with its id, cosine similarity
        and the toxic fraction of examples sharing its vector. Rows are scored independently,
        including duplicates. Null texts and texts without words have no neighbours or toxic votes.
        """
        schema = f"score double, evidence array<{_NEIGHBOUR_TYPE}>"
        return with_arrow_columns(docs, sanitize_text(text_col), schema, self._score)

    def _score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        examples = self.examples
        neighbours, cosines = examples.nearest(
            count_terms(texts, self.vocabulary), self.k
        )
        is_valid = neighbours >= 0
        example_idx = neighbours[is_valid]
        evidence = pa.StructArray.from_arrays(
            [
                examples.ids[example_idx],
                cosines[is_valid],
                examples.toxic_shares[example_idx],
            ],
            ["doc_id", "cosine", "toxic_share"],
        )
        scores = self.calibration(examples.votes(neighbours, cosines))
        return scores, to_list_array(evidence, is_valid.sum(axis=1))
