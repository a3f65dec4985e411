"""Sparse term vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import offsets, row_indices, concat_ranges, runs, split
from millrace.llm.frames import map_partitions, iter_slices


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix where row i has ``counts[i]`` ascending ``terms`` and their ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def tally(
        cls, rows: np.ndarray, terms: np.ndarray, shape: tuple[int, int]
    ) -> SparseRows:
        """Count the occurrences of each term in each row."""
        n_rows, n_terms = shape
        dtype = np.uint32 if n_rows * n_terms < 1 << 32 else np.uint64
        keys = rows.astype(dtype, copy=False) * dtype(n_terms) + terms.astype(
            dtype, copy=False
        )
        keys = keys.ravel()
        keys.sort()
        starts, occurrences = runs(keys)
        keys = keys[starts]
        counts = np.diff(
            np.searchsorted(keys, np.arange(n_rows + 1, dtype=dtype) * dtype(n_terms))
        )
        return cls((keys % dtype(n_terms)).astype(np.int64), occurrences, counts)

    @classmethod
    def add(cls, matrices: list[SparseRows], n_terms: int) -> SparseRows:
        """Sum matrices with equal row counts. Input rows may have duplicate or unsorted terms."""
        keys = np.concatenate(
            [row_indices(m.counts) * n_terms + m.terms for m in matrices]
        )
        keys, inverse = np.unique(keys, return_inverse=True)
        weights = np.bincount(inverse, np.concatenate([m.weights for m in matrices]))
        return cls(
            keys % n_terms,
            weights,
            np.bincount(keys // n_terms, minlength=len(matrices[0])),
        )

    @classmethod
    def stack(cls, matrices: list[SparseRows]) -> SparseRows:
        fields = zip(*((m.terms, m.weights, m.counts) for m in matrices))
        return cls(*map(np.concatenate, fields))

    def __len__(self) -> int:
        return len(self.counts)

    def take(self, rows: np.ndarray) -> SparseRows:
        indices = concat_ranges(offsets(self.counts)[rows], self.counts[rows])
        return SparseRows(self.terms[indices], self.weights[indices], self.counts[rows])

    def each(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the terms and weights of each row."""
        return list(
            zip(split(self.terms, self.counts), split(self.weights, self.counts))
        )

    def tf_idf(self, idf: np.ndarray) -> SparseRows:
        """Weight term counts as (1 + ln count) * idf and L2-normalise each row."""
        weights = (1 + np.log(self.weights, dtype=idf.dtype)) * idf[self.terms]
        norms = np.sqrt(
            np.bincount(row_indices(self.counts), weights * weights, len(self))
        )
        weights /= np.repeat(norms.astype(idf.dtype), self.counts)
        return SparseRows(self.terms, weights, self.counts)

    def dot(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per term."""
        products = [
            weights @ matrix.take(terms, axis=0) for terms, weights in self.each()
        ]
        return np.reshape(products, (len(self), matrix.shape[1]))


def inverse_document_frequencies(
    texts_df: DataFrame, count_terms: Callable[[pa.Array], SparseRows], n_terms: int
) -> np.ndarray:
    """Compute the smoothed IDF of ``n_terms`` terms over a DataFrame with a single text column."""

    def count_doc_freqs(batches):
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch.column(0)):
                doc_freqs[:n_terms] += np.bincount(
                    count_terms(chunk).terms, minlength=n_terms
                )
                doc_freqs[n_terms] += len(chunk)
        nonzero = np.flatnonzero(doc_freqs)
        yield nonzero, doc_freqs[nonzero]

    partial_counts_df = map_partitions(
        texts_df, "term bigint, texts bigint", count_doc_freqs
    )
    totals = (
        partial_counts_df.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(n_terms + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["texts"].to_numpy()
    return 1 + np.log((1 + doc_freqs[n_terms]) / (1 + doc_freqs[:n_terms]))
