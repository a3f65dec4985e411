"""A quality classifier that compares a text's compressed size under two zstandard dictionaries."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from millrace.llm.frames import with_arrow_columns, sanitize_text
from millrace.llm.learning import Calibration, sample_labelled_examples, sample_texts
from millrace.llm.words import to_utf8_bytes

# Compress in blocks of about this size, or back-references in long texts outweigh the dictionary.
_BLOCK_BYTES = 512
# Short texts give noisy ratios, so smooth every text with this many bytes of average text.
_PRIOR_BYTES = 96
_LEVEL = 3
_SENTENCE = re.compile(rb"[^.\n]+[.\n]*")
_CALIBRATION_FOLDS = 3
# Use short dictionary segments so that rare languages and styles are still represented.
_TRAINING_PARAMS = {"k": 64, "d": 6, "split_point": 1.0, "level": _LEVEL, "dict_id": 1}


def _blocks(text: bytes) -> list[bytes]:
    count = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * i // count : len(text) * (i + 1) // count]
        for i in range(count)
    ]


def _train_dictionary(texts: list[bytes], dict_size: int) -> bytes:
    # Deduplicate sentences so that boilerplate is not learned as a signal for either label.
    sentences = dict.fromkeys(
        sentence for text in texts for sentence in _SENTENCE.findall(text)
    )
    samples = _blocks(b"".join(sentences))
    try:
        dictionary = zstandard.train_dictionary(dict_size, samples, **_TRAINING_PARAMS)
    except zstandard.ZstdError:
        # Not enough training data: fall back to the raw samples as the dictionary.
        return b" ".join([b" " * 8, *samples])[:dict_size]
    return dictionary.as_bytes()


@dataclass(frozen=True)
class DictionaryPair:
    good: bytes
    bad: bytes

    @classmethod
    def train(cls, examples: list[tuple[bytes, int]], dict_size: int) -> DictionaryPair:
        good, bad = (
            [text for text, label in examples if label == value] for value in (1, 0)
        )
        return cls(
            _train_dictionary(good, dict_size), _train_dictionary(bad, dict_size)
        )

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return three compressed sizes per text: the total with the good dictionary, the total
        with the bad dictionary, and the largest block with the good dictionary."""
        dictionaries = map(zstandard.ZstdCompressionDict, (self.good, self.bad))
        compressors = [
            zstandard.ZstdCompressor(_LEVEL, zdict, write_dict_id=False)
            for zdict in dictionaries
        ]
        sizes = np.zeros((len(texts), 3))
        for row, blocks in enumerate(map(_blocks, texts)):
            good, bad = (
                [len(cctx.compress(block)) for block in blocks] for cctx in compressors
            )
            sizes[row] = sum(good), sum(bad), max(good, default=0)
        return sizes


def _smoothed_compression_ratios(
    texts: list[bytes], sizes: np.ndarray, prior_ratios: np.ndarray
) -> np.ndarray:
    """Return compressed size per input byte, smoothed towards ``prior_ratios`` for short texts."""
    lengths = np.array([len(text) for text in texts])
    block_lengths = lengths / np.maximum(np.ceil(lengths / _BLOCK_BYTES), 1)
    uncompressed_sizes = np.column_stack([lengths, lengths, block_lengths])
    return (sizes + prior_ratios[[0, 1, 0]] * _PRIOR_BYTES) / (
        uncompressed_sizes + _PRIOR_BYTES
    )


def _compute_features(
    texts: list[bytes], sizes: np.ndarray, prior_ratios: np.ndarray
) -> np.ndarray:
    """Compute the good dictionary's per-byte gain over the bad one, and two repetition features.

    A highly repetitive text compresses well without either dictionary, so its near-zero gain must
    be distinguished from that of a text resembling both classes. Repetition is measured over the
    whole text and in its least repetitive block, to separate partly repetitive prose from non-prose.
    """
    good_ratio, bad_ratio, max_block_ratio = _smoothed_compression_ratios(
        texts, sizes, prior_ratios
    ).T
    return np.column_stack(
        [
            bad_ratio - good_ratio,
            *np.maximum(prior_ratios[0] - [good_ratio, max_block_ratio], 0),
        ]
    )


@dataclass(frozen=True)
class CompressionClassifier:
    dictionaries: list[DictionaryPair]
    usual_rates: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_examples: int = 2000,
        max_example_bytes: int = 4 << 20,
        dictionary_bytes: int = 64 << 10,
    ) -> CompressionClassifier:
        """Train on ``docs(doc_id, text)`` and ``labels(doc_id, <label_column>)``, where 1 is good.

        Training uses at most ``max_examples`` untruncated texts and ``max_example_bytes`` per label.
        One dictionary pair is trained per cross-validation fold. Calibration is fitted on the
        out-of-fold gains, and new texts are scored on their mean sizes across the same pairs.
        With only one class, every text gets that class's score; with no labels, it gets 0.5.
        """
        labelled_df, positive_rate = sample_labelled_examples(
            docs, labels, label_column, max_examples
        )
        sample = sample_texts(
            labelled_df, "label", max_examples, max_example_bytes
        ).toArrow()
        sample = sample.sort_by(
            [(name, "ascending") for name in ("label", "doc_id", "text")]
        )
        texts = to_utf8_bytes(sample["text"])
        targets = sample["label"].to_numpy()
        examples = list(zip(texts, targets))
        pairs, sizes = [], np.zeros((len(examples), 3))
        for fold in range(_CALIBRATION_FOLDS):
            train_examples = [
                example
                for i, example in enumerate(examples)
                if i % _CALIBRATION_FOLDS != fold
            ]
            held_out = slice(fold, None, _CALIBRATION_FOLDS)
            pairs.append(DictionaryPair.train(train_examples, dictionary_bytes))
            sizes[held_out] = pairs[-1].sizes(texts[held_out])
        weights = (
            np.where(targets, positive_rate, 1 - positive_rate)
            / np.bincount(targets)[targets]
        )
        prior_ratios = weights @ _smoothed_compression_ratios(
            texts, sizes, np.full(2, 0.5)
        )
        calibration = Calibration.fit(
            _compute_features(texts, sizes, prior_ratios), targets, positive_rate
        )
        return cls(pairs, prior_ratios, calibration)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``compression_gain`` and ``score``, the probability that the whole text is good.

        Rows are scored independently, including duplicates. Null or empty text gets the average gain.
        """
        return with_arrow_columns(
            docs,
            sanitize_text(text),
            "compression_gain double, score double",
            self._score,
        )

    def _score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded_texts = to_utf8_bytes(texts)
        sizes = np.mean(
            [pair.sizes(encoded_texts) for pair in self.dictionaries], axis=0
        )
        features = _compute_features(encoded_texts, sizes, self.usual_rates)
        return features[:, 0], self.calibration(features)
