"""Split batches of texts into words and word n-grams, represented as 64-bit hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import GOLDEN_RATIO_64, mix64, offsets, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare enough to be hashed one at a time.
_LONG_WORD_BYTES = 48

_ASCII_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def letters_only(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and replace everything except letters and combining marks with spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "
    )
    return [
        text.translate(_NON_LETTERS_TO_SPACES) for text in to_utf8_bytes(normalized)
    ]


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts, delimited by ASCII whitespace."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        # The padding lets the last word be read eight bytes at a time.
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        text_offsets = offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            data, starts, ends - starts, np.diff(np.searchsorted(starts, text_offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        starts, lengths = self.starts, self.lengths
        prefixes = u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(mix64(prefixes) + lengths.astype(np.uint64))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            blocks = (
                u64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[starts[idx] :][: lengths[idx]]
            )
        return hashes


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive word hashes."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, n):
        hashes = mix64(hashes + GOLDEN_RATIO_64) ^ word_hashes[offset : offset + count]
    return hashes


def ngram_starts(word_counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each n-gram contained in one text, and the count per text."""
    ngram_counts = np.maximum(word_counts - n + 1, 0)
    return concat_ranges(offsets(word_counts)[:-1], ngram_counts), ngram_counts
