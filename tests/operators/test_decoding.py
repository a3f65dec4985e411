# The payloads in this file are synthetic, and many are intentionally malformed.

import pytest

from millrace.functions.json import may_contain_string
from millrace.operators.decoding import (
    Field,
    decode_delimited,
    decode_json,
    encode_delimited,
    split_rejected,
)
from tests.support import evaluate_expression, create_df, get_physical_plan, rows


def decoded(spark, decoder, cases, fields, **options):
    df = create_df(spark, "text string", [(text,) for text in cases]).repartition(1)
    field_names = [field.name for field in fields]
    decoded_rows = rows(
        decoder(df, "text", fields, **options), "text", *field_names, "rejection.reason"
    )
    return {row[0]: row[1:] for row in decoded_rows}


@pytest.mark.parametrize("ignore_case", [False, True])
def test_decode_json_accepts_only_single_valid_object(spark, ignore_case):
    invalid = [
        None,
        "",
        "null",
        "7",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        "{'a':1}",
    ]
    invalid += [
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,"b":tru}',
    ]
    invalid += ['{"a":1},"end-of-payload"] junk', '{"a":1},{"end-of-payload":0}']
    cases = {' {"a" : 1}\r\n': (1, None), "{}": (None, None)}
    cases |= dict.fromkeys(invalid, (None, "not_json_object"))
    fields = [Field("a", "bigint")]
    assert decoded(spark, decode_json, cases, fields, ignore_case=ignore_case) == cases


def test_type_mismatch_decodes_to_null(spark):
    types = ("string", "bigint", "double", "boolean")
    fields = [Field(f"as_{name}", name, "v") for name in types]
    expected_by_value = {
        '"7"': ("7", None, None, None),
        '"true"': ("true", None, None, None),
        "7": (None, 7, 7.0, None),
        "7.0": (None, None, 7.0, None),
        "7e0": (None, None, 7.0, None),
        str(2**63): (None, None, 2.0**63, None),
        "true": (None, None, None, True),
        **dict.fromkeys(["null", "[7]", '{"v":7}'], (None,) * 4),
    }
    cases = {
        f'{{"v":{value}}}': (*expected, None)
        for value, expected in expected_by_value.items()
    }
    assert decoded(spark, decode_json, cases, fields) == cases


def test_coercion_converts_between_strings_and_numbers(spark):
    fields = [Field("n", "bigint", coerce=True, checked=True), Field("t", coerce=True)]
    cases = {
        '{"n":"-12","t":34}': (-12, "34", None),
        '{"n":null,"t":" x "}': (None, " x ", None),
        '{"n":"1.0"}': (None, None, "wrong_type"),
        '{"n":1.0}': (None, None, "wrong_type"),
        '{"n":true}': (None, None, "wrong_type"),
        '{"n":""}': (None, None, "wrong_type"),
    }
    assert decoded(spark, decode_json, cases, fields) == cases


@pytest.mark.parametrize("ignore_case", [False, True])
def test_number_coerced_to_string_preserves_formatting(spark, ignore_case):
    numbers = ["1.50", "10.0", "1e3", "-2E+400", "-0", "0", "1234567890" * 4]
    cases = {
        rf'{{"s":"\"7\\","o":{{"t":[1,true]}},"t":0.1,"t": {n} }}': (n, None)
        for n in numbers
    }
    cases |= {'{"t":true}': (None, None), '{"t":1.5': (None, "not_json_object")}
    fields = [Field("t", coerce=True)]
    assert decoded(spark, decode_json, cases, fields, ignore_case=ignore_case) == cases


def test_duplicate_json_key_uses_last_value(spark):
    fields = [Field("id", "bigint", required=True)]
    case_sensitive = {'{"id":1,"id":2}': (2, None), '{"ID":1}': (None, "missing_field")}
    assert decoded(spark, decode_json, case_sensitive, fields) == case_sensitive
    case_insensitive = {
        '{"ID":1,"id":2}': (2, None),
        '{"id":1,"ID":2,"id":3,"Id":4}': (4, None),
    }
    assert (
        decoded(spark, decode_json, case_insensitive, fields, ignore_case=True)
        == case_insensitive
    )


def test_nested_paths_and_decimals(spark):
    fields = [Field("tag", path="a.$type.list[1]"), Field("v", "decimal(18,4)")]
    cases = {
        '{"a":{"$type":{"list":["x","y"]}},"v":-0.00005}': ("y", "-0.0001", None),
        '{"a":{"$type":"flat"},"v":7.74895}': (None, "7.7490", None),
        '{"a":[],"v":1e30}': (None, None, None),
    }
    actual = decoded(spark, decode_json, cases, fields)
    assert {
        k: (tag, v and str(v), reason) for k, (tag, v, reason) in actual.items()
    } == cases


def test_json_is_parsed_once_for_multiple_field_references(spark):
    df = create_df(spark, "text string", [("{}",)]).repartition(1)
    decoded_df = decode_json(df, "text", [Field("a"), Field("b")])
    filtered_df = decoded_df.filter("a = 'x' AND b = 'y' AND rejection IS NULL")
    assert get_physical_plan(filtered_df).count("parseJson") == 1


def test_may_contain_string_matches_escaped_strings(spark):
    texts = ['{"c":"a.b"}', '{"c":"\\u0061.b"}', '{"c":"a.bc"}']
    assert evaluate_expression(
        spark, may_contain_string("v", ["a.b"]), "string", texts
    ) == [True, True, False]
    assert evaluate_expression(
        spark, may_contain_string("v", ["a/b"]), "string", ['"a\\/b"']
    ) == [True]


def test_decode_delimited_validates_field_count_unless_ragged(spark):
    fields = [
        Field("t"),
        Field("strict", "int", checked=True),
        Field("loose", "double"),
    ]
    cases = {
        ' "a" ,1,2.5': (' "a" ', 1, 2.5, None),
        ",,": (None, None, None, None),
        "a,1,n/a": ("a", 1, None, None),
        "a,n/a,1": ("a", None, 1.0, "wrong_type"),
        "a,1": ("a", 1, None, "wrong_field_count"),
        "a,1,2,3": ("a", 1, 2.0, "wrong_field_count"),
        None: (None, None, None, "wrong_field_count"),
    }
    assert decoded(spark, decode_delimited, cases, fields) == cases
    ragged_cases = {"a,1": ("a", 1, None, None), "a,1,2,3": ("a", 1, 2.0, None)}
    assert (
        decoded(spark, decode_delimited, ragged_cases, fields, ragged=True)
        == ragged_cases
    )


def test_delimited_text_round_trips(spark):
    values = [(None, None, None), ("x y", -3, 0.1 + 0.2)]
    typed = create_df(spark, "t string, n bigint, d double", values)
    lines_df = typed.selectExpr(f"{encode_delimited(typed.columns, '|')} AS line")
    fields = [Field(*column) for column in typed.dtypes]
    valid_df, rejected_df = split_rejected(
        decode_delimited(lines_df, "line", fields, separator="|")
    )
    assert rows(valid_df.drop("line")) == values and rejected_df.isEmpty()
