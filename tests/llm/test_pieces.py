import random
from pathlib import Path

import pytest
import sentencepiece

from millrace.llm import pieces
from millrace.llm.jobs import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

MODEL_FILE = resolve_tokenizer_path("piece_bpe_32k.model")
MODEL_BYTES = Path(MODEL_FILE).read_bytes()


def encode_protobuf_field(field_number, payload):
    size = len(payload)
    header = [field_number << 3 | 2]
    while size > 127:
        header = [*header, size & 127 | 128]
        size = size >> 7
    return bytes([*header, size]) + payload


def build_model_with_character_map(rule_name, remove_extra_whitespaces):
    """Return the test model with one of SentencePiece's precompiled normalization maps."""
    character_map = (
        Path(sentencepiece.__file__).parent / "package_data" / f"{rule_name}.bin"
    ).read_bytes()
    return MODEL_BYTES + encode_protobuf_field(
        3,
        encode_protobuf_field(2, character_map)
        + bytes([4 << 3, remove_extra_whitespaces]),
    )


def generate_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *"aA  \n\t\0é▁ﬁ①㍿¨\u00a0\u200b\u0301😀𐍈\ufffd",
        "ｶﾞ",
        "e\u0301",
        "the",
        "<s>",
        "\u1100\u1161",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]


@pytest.mark.parametrize(
    "rules", [None, ("nmt_nfkc", True), ("nfkc_cf", False), ("nmt_nfkc", False)]
)
def test_token_ids_and_spans_match_sentencepiece(rules):
    model = build_model_with_character_map(*rules) if rules else MODEL_BYTES
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = pieces.AlignedEncoder(model, add_markers=False)
    for text in [*generate_edge_case_texts(), "\x01", "\x01a"]:
        proto_fields = pieces._fields(
            reference.encode(text, out_type="serialized_proto")
        )
        # In SentencePiece's protobuf output, field 2 is a piece: subfield 2 is its ID, 4 and 5 its span.
        expected = [
            dict(pieces._fields(piece))
            for field_number, piece in proto_fields
            if field_number == 2
        ]
        actual = list(zip(*encoder.encode(text.encode())))
        assert actual == [(p[2], p[4], p[5]) for p in expected], ascii(text)


def test_encoding_round_trips_and_spans_cover_text_contiguously(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 200_000, "bb"),
    ]
    encoded_df = pieces.encode(
        with_conflicting_columns(documents(spark, texts), "ids"), MODEL_FILE
    )
    reference = sentencepiece.SentencePieceProcessor(MODEL_FILE)
    columns = "doc_id", "ids", "byte_starts", "byte_ends", "decoded"
    actual = rows(pieces.decode(encoded_df, MODEL_FILE), *columns)
    for text, (_, ids, starts, ends, decoded) in zip(texts, actual, strict=True):
        assert decoded == (text or "") and ids == reference.encode(
            decoded, add_bos=True, add_eos=True
        )
        assert [0, *ends] == [*starts, len(decoded.encode())]


def test_handles_empty_input_and_null_id_arrays(spark):
    assert rows(pieces.encode(documents(spark, []), MODEL_FILE)) == []
    ids_df = create_df(spark, "ids array<int>", [(None,), ([],)])
    assert rows(pieces.decode(ids_df, MODEL_FILE), "decoded") == [("",), ("",)]
