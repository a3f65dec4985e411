import itertools
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from millrace.llm.jobs import resolve_tokenizer_path
from millrace.llm.packing import (
    pack,
    pack_by_sum_of_squares,
    to_sequences,
    tokenize_and_split,
)
from millrace.llm.tokenizing import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

CHUNK_SCHEMA = "doc_id bigint, piece int, length bigint"


def count_contiguous_sequences(packed_df, capacity):
    end_offsets = {}
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets.get(sequence_id, 0) and offset + length <= capacity
        end_offsets[sequence_id] = offset + length
    return len(end_offsets)


def test_each_bin_assignment_minimizes_sum_of_squares():
    lengths = np.random.default_rng(0).integers(1, 21, 300)
    gaps, min_bins = [], math.ceil(lengths.sum() / 20)

    def compute_sum_of_squares(bin_index, length):
        gap_counts = Counter(
            gap - length * (n == bin_index) for n, gap in enumerate([*gaps, 20])
        )
        return sum(count**2 for gap, count in gap_counts.items() if 0 < gap < 20)

    for length, bin_index, offset in zip(lengths, *pack_by_sum_of_squares(lengths, 20)):
        candidate_bins = [n for n, gap in enumerate(gaps) if gap >= length]
        candidate_bins += (
            [len(gaps)] if len(gaps) < min_bins or not candidate_bins else []
        )
        assert bin_index in candidate_bins
        assert compute_sum_of_squares(bin_index, length) == min(
            compute_sum_of_squares(n, length) for n in candidate_bins
        )
        gaps += [20] * int(bin_index == len(gaps))
        assert offset == 20 - gaps[bin_index]
        gaps[bin_index] -= length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [*"aZ1.~  \n\x0b\x1c\x85 ́Σİ😀", "'s", "'LL", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 20_000), "a " * 15, "a " * 16]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, chunk in enumerate(itertools.batched(ids, 16)):
            expected.append(
                (doc_id, n, np.array(chunk, "<u4").tobytes(), 16 * n, len(chunk))
            )
    docs = with_conflicting_columns(documents(spark, texts), "piece")
    assert (
        rows(tokenize_and_split(docs, resolve_tokenizer_path(name), 16, 1)) == expected
    )


def test_batched_bpe_matches_reference_tokenizer():
    tokenizer_json = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text()
    reference = Tokenizer.from_str(tokenizer_json)
    batched = BatchTokenizer(tokenizer_json)
    rng = random.Random(0)
    assert batched._encode_plain != batched._by_library
    subwords = [token.removesuffix("</w>") for token in sorted(reference.get_vocab())]
    words = [f"{char}a{char * 5}.{char}" for char in map(chr, range(0x500))]
    words += [
        "".join(rng.choices(subwords, k=rng.randint(1, 4))).title()
        for _ in range(30_000)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(words, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in batched.encode(pa.array(words))] == expected


def test_sharded_packing_preserves_rows_and_is_near_optimal(spark):
    rng = random.Random(0)
    values = [(n, 0, min(128, 1 + int(rng.expovariate(1 / 30)))) for n in range(4000)]
    values += [(None, 0, 7)] * 2000
    packed_df = pack(
        with_conflicting_columns(
            create_df(spark, CHUNK_SCHEMA, values), "offset", "other"
        ),
        128,
        1500,
    )
    assert Counter(rows(packed_df, "doc_id", "piece", "length")) == Counter(values)
    assert (
        count_contiguous_sequences(packed_df, 128)
        <= 1.01 * sum(row[2] for row in values) / 128
    )


def test_sequences_concatenate_chunk_token_ids(spark):
    docs = documents(spark, ["a b c", None, "d " * 9])
    packed_df = pack(
        tokenize_and_split(docs, resolve_tokenizer_path("word_bpe_49k.json"), 8, 1), 8
    )
    sequences = dict(rows(to_sequences(packed_df), "sequence_id", "ids"))
    assert sorted(map(len, sequences.values())) == [7 * 4, 8 * 4]
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_pack_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert rows(pack(create_df(spark, CHUNK_SCHEMA, []), 8)) == []
    with pytest.raises(PySparkException, match="from 1 to 8"):
        pack(create_df(spark, CHUNK_SCHEMA, [(1, 0, 9)]), 8).collect()
