"""Batch tokenization that produces exactly the same token ids as the ``tokenizers`` library.

The library takes about a second per megabyte. Two fast paths are enabled when a probe shows that
the tokenizer supports them: each distinct word in a batch is encoded once, and BPE merges are
vectorized across plain words. Everything else falls back to the library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.arrays import (
    from_list_array,
    offsets,
    concat_ranges,
    split,
    to_list_array,
)

# Short words of Latin-1 or Russian letters and ASCII punctuation. Digits, apostrophes and the
# angle brackets of special tokens are excluded because they follow different rules.
_PLAIN_WORD = r"\A[!-&(-/:;=?-~À-ÖØ-öø-ÿА-я]+\z"
_MAX_PLAIN_WORD_BYTES = 64
_IS_LETTER = np.array([code >= 0x80 or chr(code).isalpha() for code in range(256)])

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_PROBE_TEXT = (
    " It's a  TEST,\tof 12 (Größe)\r\nÉté?!\x0b\x0cwell-known snake_case Привет . \n"
)

_WORD_BATCH_SIZE = 8192
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class _BytePairEncoder:
    """Byte-pair encoder for lowercased runs of letters or punctuation, with end-of-word markers."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        byte_chars = [
            chr(256 + unprintable.index(b) if b in unprintable else b)
            for b in range(256)
        ]
        self._ids_of_bytes = np.array(
            [
                [vocabulary.get(char + end, 0) for char in byte_chars]
                for end in ("", suffix)
            ]
        )
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._pairs = pd.Index(pairs)
        self._merged = np.array(
            [vocabulary.get(left + right, 0) for left, right in merges]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        lowered = pc.utf8_lower(words)
        word_offsets = offsets(pc.binary_length(lowered).to_numpy())
        data = np.frombuffer(lowered.buffers()[2], np.uint8, word_offsets[-1])
        is_run_end = np.diff(_IS_LETTER[data], append=False)
        is_run_end[word_offsets[1:] - 1] = True
        ids = self._ids_of_bytes[is_run_end.view(np.uint8), data]

        # Each pass applies the leftmost lowest-rank merge in every run that still has one.
        positions = np.arange(len(ids))
        run_lengths = np.diff(np.flatnonzero(is_run_end), prepend=-1)
        while len(run_lengths):
            symbols = ids[positions]
            starts = offsets(run_lengths)
            ranks = np.append(
                self._pairs.get_indexer(symbols[:-1] << 32 | symbols[1:]), -1
            )
            ranks[starts[1:] - 1] = -1
            # View as unsigned so that unmergeable pairs (rank -1) sort last.
            sort_keys = (ranks << 32 | np.arange(len(ranks))).view(np.uint64)
            best = np.minimum.reduceat(sort_keys, starts[:-1]).view(np.int64)
            has_merge = best >= 0
            left = best[has_merge] & 0xFFFFFFFF
            ids[positions[left]], ids[positions[left + 1]] = (
                self._merged[best[has_merge] >> 32],
                -1,
            )
            is_active = np.repeat(has_merge, run_lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            run_lengths = run_lengths[has_merge] - 1
        remaining = np.flatnonzero(ids >= 0)
        counts = np.diff(np.searchsorted(remaining, word_offsets))
        return to_list_array(ids[remaining].astype(np.int32), counts)


class BatchTokenizer:
    """Tokenizer built from a JSON ``definition``, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        words = pa.array(_PROBE_TEXT.split())
        expected_ids = self._by_library(pa.array([_PROBE_TEXT]))
        self._ignores_spaces = self._by_library(words).values == expected_ids.values
        plain_words = words.filter(pc.match_substring_regex(words, _PLAIN_WORD))
        model = json.loads(definition)["model"]
        bpe = _BytePairEncoder(model) if model.get("end_of_word_suffix") else None
        bpe_matches = bpe is not None and bpe.encode(plain_words) == self._by_library(
            plain_words
        )
        self._encode_plain = bpe.encode if bpe_matches else self._by_library

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        is_plain &= pc.binary_length(words).to_numpy() <= _MAX_PLAIN_WORD_BYTES
        encoder_inputs = (self._by_library, words.filter(~is_plain)), (
            self._encode_plain,
            words.filter(is_plain),
        )
        chunks = [
            encode(subset.slice(start, _WORD_BATCH_SIZE))
            for encode, subset in encoder_inputs
            for start in range(0, len(subset), _WORD_BATCH_SIZE)
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain) + np.sum(~is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks().take(indices)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return an iterator with one array of token ids per text."""
        if not self._ignores_spaces:
            return iter(split(*from_list_array(self._by_library(texts))))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids, counts = from_list_array(self._of_words(dict_encoded.dictionary))
        starts = offsets(counts)
        indices_per_text = split(
            dict_encoded.indices.to_numpy(), words.value_lengths().to_numpy()
        )
        return (
            ids[concat_ranges(starts[idx], counts[idx])] for idx in indices_per_text
        )
