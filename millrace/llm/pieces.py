"""SentencePiece encoding with source byte offsets for each piece.

This module normalises text with the model's precompiled character map and tracks the source offset
of every normalised byte. The sentencepiece library runs with its own normaliser disabled and only
segments the text. Each piece's offsets are then mapped back to the source. Note that a model's
user-defined symbols are not exempt from its character map here.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millrace.llm.arrays import from_list_array, offsets, split, to_list_array
from millrace.llm.frames import with_arrow_columns, sanitize_text
from millrace.llm.words import to_utf8_bytes

# Protobuf field numbers in the model file, for the model, trainer spec and normaliser spec.
_TRAINER, _NORMALISER = 2, 3
_WHITESPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5

# A normaliser spec with an empty map and all three flags off. Append it to override a model's spec.
_IDENTITY_NORMALISER_SPEC = bytes.fromhex("1a08 1200 1800 2000 2800")

_SPACE_MARK = "▁".encode()
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}

# sentencepiece uses about 60 bytes of memory per character, so long texts are split into chunks
# between a word and the following space, unless a piece could span that boundary.
_CHUNK_PATTERN = re.compile(r"(?s).{32768,}?(?<!▁)(?=▁)|.+")


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        value, pos = (
            (_WIRE_TYPE_WIDTHS[wire_type], pos)
            if wire_type in _WIRE_TYPE_WIDTHS
            else _read_varint(message, pos)
        )
        if wire_type:
            value, pos = message[pos : pos + value], pos + value
        yield field_number, value


def _parse_model_spec(model: bytes, spec_field: int) -> dict[int, int | bytes]:
    return dict(
        _fields(
            b"".join(
                value
                for field_number, value in _fields(model)
                if field_number == spec_field
            )
        )
    )


class CharacterMap:
    """Rewrite rules, compiled to a double-array trie and a pool of null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._jumps = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = (units & 0x100) != 0
        self._values = units & 0x7FFFFFFF
        self._pool = compiled[4 + trie_size :]

    def rewrites(self, data: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Yield the start, end and replacement of each leftmost-longest rule match."""
        if not len(self._labels):
            return
        # Traverse the trie from all characters at once; most traversals stop at the first byte.
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._jumps[0])
        lengths, pool_offsets = np.zeros((2, len(data)), np.int32)
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes = nodes ^ labels
            matches = self._labels[nodes] == labels
            starts = starts[matches]
            nodes = nodes[matches]
            depth = depth + 1
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._jumps[nodes]
            lengths[starts[is_terminal]] = depth
            pool_offsets[starts[is_terminal]] = self._values[nodes[is_terminal]]
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        end = 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= end:
                end = start + int(lengths[start])
                pool_offset = pool_offsets[start]
                yield start, end, self._pool[
                    pool_offset : self._pool.index(0, pool_offset)
                ]


class Normaliser:
    """Applies a model's normalisation and tracks the source offset of every output byte."""

    def __init__(self, model: bytes):
        spec = _parse_model_spec(model, _NORMALISER)
        self._map = CharacterMap(spec.get(_CHARACTER_MAP, b""))
        self._adds_space = spec.get(_ADD_SPACE, 1)
        self._trims = spec.get(_TRIM_SPACES, 1)
        self._space = _SPACE_MARK if spec.get(_ESCAPE_SPACES, 1) else b" "
        self._space_last = _parse_model_spec(model, _TRAINER).get(
            _WHITESPACE_AS_SUFFIX_FIELD, 0
        )

    def _rewrite(self, source: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Return mapped bytes, source offsets and the start of the first rewrite not to one space."""
        data = np.frombuffer(source, np.uint8)
        positions = np.arange(len(data), dtype=np.int32)
        character_starts = np.maximum.accumulate(positions * (data & 0xC0 != 0x80))
        parts = []
        src_offsets = []
        prev_end = 0
        first_nonspace_rewrite = len(source)
        for start, end, replacement in self._map.rewrites(data):
            parts += source[prev_end:start], replacement
            src_offsets += character_starts[prev_end:start], np.full(
                len(replacement), start, np.int32
            )
            prev_end = end
            if replacement != b" ":
                first_nonspace_rewrite = min(first_nonspace_rewrite, start)
        rewritten = np.frombuffer(b"".join([*parts, source[prev_end:]]), np.uint8)
        return (
            rewritten,
            np.concatenate([*src_offsets, character_starts[prev_end:]]),
            first_nonspace_rewrite,
        )

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset."""
        data, src_offsets, first_nonspace_rewrite = self._rewrite(source)
        is_space, start = data == ord(" "), 0
        if self._trims:
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            src_offsets = src_offsets[keep_mask]
            is_space = is_space[keep_mask]
            start = min([first_nonspace_rewrite, *src_offsets[:1]])
        if start == len(source):
            return b"", np.zeros(1, np.int32)
        text = data.tobytes().replace(b" ", self._space)
        space_len = len(self._space)
        src_offsets = np.append(
            np.repeat(src_offsets, 1 + is_space * (space_len - 1)),
            np.int32(len(source)),
        )
        if self._adds_space and not self._space_last:
            text = self._space + text
            src_offsets = np.append(np.full(space_len, start, np.int32), src_offsets)
        end = len(text)
        while self._trims and text.endswith(self._space, 0, end):
            end -= space_len
        text = text[:end]
        src_offsets = src_offsets[: end + 1]
        if self._adds_space and self._space_last:
            text = text + self._space
            src_offsets = np.append(src_offsets, src_offsets[-1:].repeat(space_len))
        return text, src_offsets


class AlignedEncoder:
    """Encodes texts to token ids and their UTF-8 byte spans in the source."""

    def __init__(self, model: bytes, add_markers: bool = True):
        self._normalise = Normaliser(model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=model + _IDENTITY_NORMALISER_SPEC
        )
        ids = list(range(len(segmenter)))
        pieces = segmenter.id_to_piece(ids)
        self._widths = np.where(
            segmenter.is_byte(ids), 1, [len(p.encode()) for p in pieces]
        )
        self._spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        self._begin, self._end = (
            np.array([special_id] if add_markers and special_id >= 0 else [], np.int32)
            for special_id in (segmenter.bos_id(), segmenter.eos_id())
        )

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and their start and end byte offsets in ``source``."""
        text, src_offsets = self._normalise(source)
        chunks = (
            [text.decode()]
            if self._spans_words
            else _CHUNK_PATTERN.findall(text.decode())
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(map(self._segmenter.encode, chunks)), "i4"
        )
        byte_lengths = self._widths[ids]
        if self._segmenter.unk_id() in ids:
            segmented = (
                self._segmenter.encode(chunk, out_type=str) for chunk in chunks
            )
            byte_lengths = [
                len(piece.encode()) for pieces in segmented for piece in pieces
            ]
        boundaries = src_offsets[offsets(byte_lengths)]
        bos_offset = np.zeros_like(self._begin)
        eos_offset = np.full_like(self._end, len(source))
        return (
            np.concatenate([self._begin, ids, self._end]),
            np.concatenate([bos_offset, boundaries[:-1], eos_offset]),
            np.concatenate([bos_offset, boundaries[1:], eos_offset]),
        )

    def encode_all(self, texts: pa.Array) -> list[pa.ListArray]:
        columns = list(zip(*map(self.encode, to_utf8_bytes(texts))))
        counts = [len(ids) for ids in columns[0]]
        return [to_list_array(np.concatenate(column), counts) for column in columns]


def encode(
    docs: DataFrame, model_file: str, text: str = "text", add_markers: bool = True
) -> DataFrame:
    """Add the token ``ids`` of each full text, with their ``byte_starts`` and ``byte_ends``.

    BOS and EOS tokens have empty spans and are the only output for a null or empty text. If a
    character maps to several pieces, the last gets its span and the others get empty spans. Rows
    are encoded independently, including duplicates. The model file is read on the driver, so
    executors do not need a copy.
    """
    model = Path(model_file).read_bytes()
    return with_arrow_columns(
        docs,
        sanitize_text(text),
        "ids array<int>, byte_starts array<int>, byte_ends array<int>",
        AlignedEncoder.encode_all,
        setup=lambda: AlignedEncoder(model, add_markers),
    )


def decode(df: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each list of token ids. A null list yields an empty string."""
    model = Path(model_file).read_bytes()

    def decode_batch(
        processor: SentencePieceProcessor, id_lists: pa.Array
    ) -> list[list[str]]:
        return [
            [
                processor.decode(row.tolist())
                for row in split(*from_list_array(id_lists))
            ]
        ]

    return with_arrow_columns(
        df,
        F.col(ids_col),
        "decoded string",
        decode_batch,
        setup=lambda: SentencePieceProcessor(model_proto=model),
    )
