import base64
import random
import uuid
from datetime import date, datetime

import pytest

from millrace.functions import records, text
from millrace.functions.sql import literal
from tests.support import evaluate_expression, rows


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, data_type, cases)))
        == cases
    )


def test_sql_literals_round_trip(spark):
    values = ["it's", "a\\b\\", "${env:HOME}", "100\\%", "é\n", ""]
    values += [-5, 2**62, 0.1, True, b"\x00\xff"]
    values += [datetime(1969, 12, 31, 23, 59, 59, 999_999), date(2024, 2, 29)]
    assert rows(spark.range(1), *map(literal, values)) == [tuple(values)]


def test_parse_integer_rejects_malformed_and_out_of_range_values(spark):
    invalid = dict.fromkeys(
        [" 7", "7\n", "+7", "7.0", "1e3", "", "-", "٣", str(2**63), None]
    )
    assert_evaluates_to(
        spark,
        text.parse_as("v", "bigint"),
        {"007": 7, str(-(2**63)): -(2**63), **invalid},
    )
    assert_evaluates_to(
        spark, text.parse_as("v", "int"), {"2147483647": 2**31 - 1, "2147483648": None}
    )


def test_parse_double_requires_decimal_notation(spark):
    invalid = dict.fromkeys(["NaN", "Infinity", "1d", "0x10", " 1", ".", "1;2"])
    assert_evaluates_to(
        spark,
        text.parse_as("v", "double"),
        {"-90.25": -90.25, "4": 4.0, "1e-2": 0.01, **invalid},
    )


def test_piece_uses_one_based_index_and_literal_separator(spark):
    assert_evaluates_to(
        spark, text.piece("v", ".", 2), {"a.b.c": "b", "a.": "", "a": None, None: None}
    )


def test_capture_distinguishes_empty_group_from_no_match(spark):
    assert_evaluates_to(
        spark, text.capture("v", r"<(\d*)>"), {"a<12>": "12", "<>": "", "none": None}
    )


def test_split_lines_splits_only_on_lf_and_crlf(spark):
    assert_evaluates_to(
        spark, text.split_lines("v"), {"a\r\nb\rc\n\nd": ["a", "b\rc", "", "d"]}
    )


def test_concat_skips_nulls(spark):
    assert_evaluates_to(spark, text.concat_non_null("v", "'!'"), {"a": "a!", None: "!"})


def test_delete_whitespace_removes_only_breaking_whitespace(spark):
    whitespace_codes = {
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x1680,
        *range(0x2000, 0x2007),
    }
    whitespace_codes |= {*range(0x2008, 0x200B), 0x2028, 0x2029, 0x205F, 0x3000}
    characters = [chr(code) for code in (*range(0xD800), *range(0xE000, 0x10000))]
    expected = "".join(char for char in characters if ord(char) not in whitespace_codes)
    assert_evaluates_to(
        spark,
        text.delete_whitespace("v"),
        {"".join(characters): expected, "a b": "ab", None: None},
    )


def test_keyword_length_counts_code_points(spark):
    assert_evaluates_to(
        spark, text.to_keyword("v"), {"🚚" * 256: "🚚" * 256, "a" * 257: None, "": ""}
    )


def test_keywords_match_whole_words_ignoring_ascii_case(spark):
    cases = {
        "#Freight by air-FREIGHT, in c++": ["c++", "freight"],
        "freighter éfreight freight7 𝒜freight": [],
        "_freight_": ["freight"],
        "🚚freight": ["freight"],
        None: [],
    }
    assert_evaluates_to(
        spark, text.find_keywords("v", ["Freight", "c++", "freight"]), cases
    )


def test_invalid_utf8_decoding_matches_python(spark):
    # Synthetic byte strings, mostly invalid UTF-8 sequences.
    rng = random.Random(1)
    alphabet = b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    samples = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(500)]
    lenient = {data: data.decode(errors="replace") for data in samples}
    strict = {
        data: decoded if decoded.encode() == data else None
        for data, decoded in lenient.items()
    }
    assert_evaluates_to(spark, text.decode_utf8("v"), lenient, "binary")
    assert_evaluates_to(spark, text.try_decode_utf8("v"), strict, "binary")


def test_substring_by_bytes_requires_character_boundaries(spark):
    data = "é🚚#a".encode()

    def decode_span(start, end):
        try:
            return data[start:end].decode() if 0 <= start < end <= len(data) else None
        except UnicodeDecodeError:
            return None

    cases = {
        (start, end): decode_span(start, end)
        for start in range(-1, 10)
        for end in range(-1, 10)
    }
    assert_evaluates_to(
        spark, text.substring_by_bytes("'é🚚#a'", "v[0]", "v[1]"), cases, "array<int>"
    )


def test_base64_round_trips_without_line_breaks(spark):
    data = "é".encode() * 200
    assert_evaluates_to(
        spark,
        text.to_base64("v"),
        {data: base64.b64encode(data).decode(), b"": ""},
        "binary",
    )
    round_trip_expr = text.base64_to_text(text.to_base64("v"))
    assert_evaluates_to(
        spark, round_trip_expr, {data: "é" * 200, b"": "", b"\xff": None}, "binary"
    )


def test_deterministic_uuid_distinguishes_part_boundaries(spark):
    parts = [["a", "bc"], ["ab", "c"], ["abc", None], [None, "abc"], ["a", "bc"]]
    ids = evaluate_expression(
        spark, text.deterministic_uuid("v[0]", "v[1]"), "array<string>", parts
    )
    assert ids[0] == ids[-1] and len(set(ids)) == 4
    assert all(uuid.UUID(value).version == 8 for value in ids)


def test_unquote_key_strips_only_one_enclosing_quote_pair(spark):
    cases = {'"14"': "14", "14": "14", '"': '"', '""': "", '"1': '"1', '""a""': '"a"'}
    assert_evaluates_to(spark, records.unquote_key("v"), cases)


@pytest.mark.parametrize("number", [0, 190, -1, 2**63 - 1, -(2**63)])
def test_long_keys_are_signed_and_eight_bytes(spark, number):
    key = number.to_bytes(8, "big", signed=True)
    assert_evaluates_to(
        spark, records.long_key("v"), {key: number, key[4:]: None, None: None}, "binary"
    )
