"""Nearest-centroid language identification, with several n-gram centroids per language."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import from_list_array, offsets, to_list_array
from millrace.llm.frames import with_arrow_columns, iter_slices, sanitize_text
from millrace.llm.learning import sample_texts
from millrace.llm.sparse import SparseRows, inverse_document_frequencies
from millrace.llm.words import letters_only

UNDETERMINED = "und"

_TERM_BITS = 16
_TERMS = 1 << _TERM_BITS
_MAX_NGRAM_LENGTH = 3
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Very long texts are processed in chunks of this many characters.
_CHUNK_SIZE = 2 << 20
_KMEANS_ITERATIONS = 6
# Limits the size of the model, which is shipped to every task. Each centroid takes 256 KB.
_MAX_CENTROIDS = 1024


def _count_chunk_ngrams(
    code_points: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> SparseRows:
    """Count the n-grams starting in a chunk; ``row_indices`` maps each code point to its text."""
    is_letter = code_points != ord(" ")
    size = len(row_indices)
    # Keep letter unigrams, and bigrams and trigrams with a letter second, so none spans two words.
    valid_masks = is_letter[:size], is_letter[1 : size + 1], is_letter[1 : size + 1]
    terms = np.empty((_MAX_NGRAM_LENGTH, size), np.uint32)
    hashes = np.ones(size, np.uint32)
    for step in range(_MAX_NGRAM_LENGTH):
        hashes += code_points[step : size + step]
        hashes *= _HASH_MULTIPLIER
        np.multiply(
            hashes >> np.uint32(32 - _TERM_BITS), valid_masks[step], out=terms[step]
        )
    term_freqs = SparseRows.tally(row_indices, terms, (num_rows, _TERMS))
    # Drop term 0, which all masked positions were mapped to.
    is_valid = term_freqs.terms != 0
    counts = np.diff(
        np.searchsorted(np.flatnonzero(is_valid), offsets(term_freqs.counts))
    )
    return SparseRows(term_freqs.terms[is_valid], term_freqs.weights[is_valid], counts)


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count each text's hashed 1- to 3-grams of lowercase letters and word boundaries."""
    padded = [f" {text.decode()}  " for text in letters_only(texts)]
    code_points = np.frombuffer(
        "".join([*padded, " " * _MAX_NGRAM_LENGTH]).encode("utf-32-le"), np.uint32
    )
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in padded]
    )
    chunk_counts = [
        _count_chunk_ngrams(
            code_points[start:][: _CHUNK_SIZE + _MAX_NGRAM_LENGTH],
            row_indices[start:][:_CHUNK_SIZE],
            len(texts),
        )
        for start in range(0, len(row_indices), _CHUNK_SIZE)
    ]
    return (
        chunk_counts[0]
        if len(chunk_counts) == 1
        else SparseRows.add(chunk_counts, _TERMS)
    )


def _spherical_kmeans(vectors: SparseRows, k: int) -> np.ndarray:
    """Run spherical k-means and return one unit centroid per row, dropping empty clusters."""

    def compute_centroids(members: SparseRows, assignments: np.ndarray) -> np.ndarray:
        flat_indices = np.repeat(assignments * _TERMS, members.counts) + members.terms
        sums = np.bincount(flat_indices, members.weights, k * _TERMS).reshape(k, _TERMS)
        norms = np.linalg.norm(sums, axis=1)
        return (sums[norms > 0] / norms[norms > 0, None]).astype(np.float32)

    nonempty_rows = np.flatnonzero(vectors.counts)
    seeds = vectors.take(np.random.default_rng(0).permutation(nonempty_rows)[:k])
    centroids = compute_centroids(seeds, np.arange(len(seeds)))
    for _ in range(_KMEANS_ITERATIONS if len(seeds) else 0):
        centroids = compute_centroids(
            vectors, vectors.dot(centroids.T.copy()).argmax(axis=1)
        )
    return centroids


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model with one ``centroids`` column per entry of ``languages``, where most languages repeat.

    Short texts are far from every centroid, so the rejection threshold depends on text size:
    ``floors`` is the minimum cosine similarity at each of ``sizes`` (log2 of distinct n-grams).
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(1))
    floors: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        max_examples: int = 1500,
        max_example_bytes: int = 4 << 20,
        tolerance: float = 0.5,
    ) -> LanguageIdentifier:
        """Train on the rows of ``docs(text, lang)`` with a non-null language and at least one letter.

        The IDF and rejection thresholds use all such rows. Each language is clustered in its own
        task, on at most ``max_examples`` untruncated texts and ``max_example_bytes`` in total.
        A text is rejected if its cosine similarity is below the mean for its size by more than the
        fraction ``tolerance``.
        """
        if (
            docs.select("lang").distinct().count() * centroids_per_language
            > _MAX_CENTROIDS
        ):
            raise ValueError(
                f"more than {_MAX_CENTROIDS} centroids; take fewer per language"
            )
        labelled_df = docs.select("lang", sanitize_text("text").alias("text")).filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        idf = inverse_document_frequencies(
            labelled_df.select("text"), count_ngrams, _TERMS
        )
        idf = idf.astype(np.float32)

        def fit_centroids(examples):
            texts = pc.unique(examples["text"]).sort()
            vectors = SparseRows.stack(
                [count_ngrams(chunk).tf_idf(idf) for chunk in iter_slices(texts)]
            )
            centroid_matrix = _spherical_kmeans(vectors, centroids_per_language)
            centroids = to_list_array(
                centroid_matrix.ravel(), np.full(len(centroid_matrix), _TERMS)
            )
            return pa.table(
                {
                    "lang": examples["lang"][: len(centroid_matrix)],
                    "centroid": centroids,
                }
            )

        sample = sample_texts(labelled_df, "lang", max_examples, max_example_bytes)
        centroids_df = sample.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, centroid array<float>"
        )
        table = centroids_df.toArrow().sort_by("lang")
        if not len(table):
            return cls(idf, [UNDETERMINED], np.zeros((_TERMS, 1), np.float32))
        values, _ = from_list_array(table["centroid"].combine_chunks())
        model = cls(idf, table["lang"].to_pylist(), values.reshape(-1, _TERMS).T.copy())

        scored = model.identify(labelled_df).withColumn(
            "size", F.log2(F.col("n_ngrams") + 1)
        )
        means = (
            scored.groupBy(F.floor("size")).agg(F.avg("size"), F.avg("score")).collect()
        )
        _, sizes, similarities = np.round(sorted(means), 6).T
        return replace(model, sizes=sizes, floors=similarities * (1 - tolerance))

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its cosine similarity as ``score``, ``n_ngrams`` and ``rejected``.

        Rejected texts still get their nearest language; ties are broken alphabetically.
        Null texts and texts without letters get ``und``, score 0 and are rejected. A model trained
        on no languages predicts ``und`` for every text and rejects only those without letters.
        """
        schema = "lang_pred string, score double, n_ngrams bigint, rejected boolean"
        return with_arrow_columns(docs, sanitize_text(text), schema, self._identify)

    def _identify(self, texts: pa.Array) -> tuple:
        vectors = count_ngrams(texts).tf_idf(self.idf)
        similarities = vectors.dot(self.centroids)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        nearest = np.array(self.languages, object)[similarities.argmax(axis=1)]
        scores = (
            np.clip(similarities.max(axis=1).astype(np.float64), 0, 1) * has_letters
        )
        thresholds = np.interp(np.log2(vectors.counts + 1), self.sizes, self.floors)
        rejected = ~has_letters | (scores < thresholds)
        return (
            np.where(has_letters, nearest, UNDETERMINED),
            scores,
            vectors.counts,
            rejected,
        )
