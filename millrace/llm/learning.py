"""Shared classifier utilities: fold assignment, bounded sampling and calibration."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.llm.frames import sanitize_text
from millrace.storage import store

_BINS_PER_HALVING = 16


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds == fold


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_per_label: int
) -> tuple[DataFrame, float]:
    """Return a materialized ``(doc_id, label, text)`` sample and the overall rate of label 1.

    At most ``max_per_label`` ids are sampled by hash for each of the labels 0 and 1. Only these are
    broadcast, so the corpus is not shuffled. Other labels, null ids and labels without a document
    are ignored. Within each label, texts are deduplicated and each id contributes at most one text.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).where("doc_id IS NOT NULL AND label IN (0, 1)")
    positive_rate = valid_labels.agg(F.avg("label")).first()[0]
    ids = valid_labels.distinct()
    negatives, positives = (
        ids.where(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for value in (0, 1)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("label", sanitize_text("text").alias("text"))
        .agg(F.min("doc_id").alias("doc_id"))
    )
    materialized = store(examples.withColumn("hash", F.xxhash64("text")), "examples")
    dedup_keys = materialized.groupBy("doc_id", "label").agg(
        F.min("hash").alias("hash")
    )
    sample = materialized.join(
        F.broadcast(dedup_keys), dedup_keys.columns, "semi"
    ).drop("hash")
    return sample, 0.5 if positive_rate is None else positive_rate


def sample_texts(
    df: DataFrame, group_column: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated texts, up to ``max_rows`` and ``max_bytes`` per value of ``group_column``.

    Texts are hashed into about a thousand bins of geometrically increasing size. The bins are
    measured and only those that fit are selected, which guarantees the limits without shuffling text.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("text"), 1) + 0.5) / 2.0**63
    binned = df.withColumn("bin", F.floor(F.log2(uniform) * _BINS_PER_HALVING))
    bin_sizes = binned.groupBy(group_column, "bin").agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    selected_bins = []
    row_totals = Counter()
    byte_totals = Counter()
    for group, bin_id, count, size in sorted(bin_sizes.collect()):
        if (
            row_totals[group] + count <= max_rows
            and byte_totals[group] + size <= max_bytes
        ):
            row_totals[group] += count
            byte_totals[group] += size
            selected_bins.append({group_column: group, "bin": bin_id})
    # Unlike a list, an Arrow table needs no extra Python workers on the executors.
    schema = bin_sizes.select(group_column, "bin").schema
    bins_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected_bins, to_arrow_schema(schema))
    )
    return binned.join(F.broadcast(bins_df), [group_column, "bin"], "semi").drop("bin")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps raw features to the probability of label 1 (Platt scaling)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, positive_rate: float
    ) -> Calibration:
        """Fit on one row of ``features`` per example, weighting classes to match ``positive_rate``.

        If either class has no examples, the model predicts a constant ``positive_rate``.
        """
        num_pos, count = int(labels.sum()), len(labels)
        if num_pos in (0, count):
            positive_rate = min(max(positive_rate, 1e-6), 1 - 1e-6)
            return cls(
                np.zeros(features.shape[1]),
                float(np.log(positive_rate / (1 - positive_rate))),
            )
        weights = count * np.where(
            labels, positive_rate / num_pos, (1 - positive_rate) / (count - num_pos)
        )
        # Label smoothing keeps the slopes finite when the classes are linearly separable.
        targets = np.where(
            labels, (num_pos + 1) / (num_pos + 2), 1 / (count - num_pos + 2)
        )
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-9)
        design = np.column_stack([(features - mean) / scale, np.ones(count)])

        def loss(candidate: np.ndarray) -> float:
            log_odds = design @ candidate
            return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            probs = sigmoid(design @ coefs)
            hessian = (design.T * (weights * probs * (1 - probs))) @ design
            step = np.linalg.pinv(hessian) @ (design.T @ (weights * (targets - probs)))
            if np.abs(step).max() < 1e-6:
                break
            coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
        slopes = coefs[:-1] / scale
        return cls(slopes, float(coefs[-1] - slopes @ mean))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.slopes).sum(axis=1) + self.intercept)
