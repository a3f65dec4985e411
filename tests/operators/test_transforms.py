import json

import pytest

from millrace.operators import transforms
from millrace.operators.decoding import reject_where
from millrace.operators.process import process_records
from millrace.plans.sensors.readings import FILE_NAME_KEY_TRANSFORMS
from tests.support import create_df, get_physical_plan, rows

HEADER = "file.name.without.extension"


def test_chain_keys_records_by_last_file_name_header(spark):
    header_lists = [
        [(HEADER, b"1_old"), ("other", b"2"), (HEADER, b"007_data")],
        [(HEADER, b"1_old"), (HEADER, None)],
        [(HEADER, b"site_9")],
        [],
        None,
    ]
    text = '{"key":"own","kept":{"a":[1,null]},"nothing":null}'
    schema = (
        "number int, headers array<struct<key: string, value: binary>>, text string"
    )
    records_df = create_df(
        spark, schema, [(i, headers, text) for i, headers in enumerate(header_lists)]
    )
    transformed_df = transforms.chain(
        transforms.parse_json_value(records_df, "text"), FILE_NAME_KEY_TRANSFORMS
    )
    actual = rows(transformed_df, "number", "string(msg_key)", "to_json(msg_value)")
    assert [key for _, key, _ in actual] == ["007", None, None, None, None]
    for *_, value in actual:
        assert json.loads(value) == {"kept": {"a": [1, None]}, "nothing": None}
    assert "Exchange" not in get_physical_plan(transformed_df)


def test_only_modified_values_are_reserialized(spark):
    texts = ['{"b": 1.0, "a": 2}', '{"c": 3, "a": 2}']
    parsed_df = transforms.parse_json_value(
        create_df(spark, "text string", zip(texts)), "text"
    )
    serialized_df = transforms.serialize_json_value(
        transforms.drop_fields("c")(parsed_df)
    )
    assert rows(serialized_df, "msg_value") == [('{"a":2}',), (texts[0],)]


def test_transforms_support_struct_values(spark):
    schema = (
        "msg_value struct<id: int, name: string, meta: struct<keep: int, drop: int>>"
    )
    records_df = create_df(
        spark, schema, [({"id": 4, "name": "t-12", "meta": {"keep": 1, "drop": 2}},)]
    )
    steps = [
        ("number", transforms.regex_to_field("name", r"(\d+)", "number")),
        ("key", transforms.value_to_key("id", "number")),
        ("drop", transforms.drop_fields("name", "meta.drop")),
        ("rename", transforms.rename_fields({"id": "truck"})),
    ]
    assert rows(transforms.chain(records_df, steps), "msg_key", "msg_value") == [
        ({"id": 4, "number": "12"}, {"meta": {"keep": 1}, "number": "12", "truck": 4})
    ]


def test_chain_error_includes_failing_transform_name(spark):
    records_df = create_df(spark, "msg_value struct<id: int>", [])
    with pytest.raises(ValueError, match="'make key'"):
        transforms.chain(records_df, [("make key", transforms.value_to_key("missing"))])


def test_key_by_json_field_reports_matched_unmatched_or_failure(spark):
    # Synthetic payloads; the last two are intentionally malformed.
    cases = {
        '{"id":14}': ("14", "matched"),
        '{"id":""}': ("", "matched"),
        **dict.fromkeys(
            ['{"id":1.5}', '{"ID":1}', '[{"id":1}]', "null"], (None, "unmatched")
        ),
        **dict.fromkeys([None, "", '{"id":1', '{"id":1}}'], (None, "failure")),
    }
    records_df = create_df(spark, "payload string", [(payload,) for payload in cases])
    keyed_df = transforms.key_by_json_field(records_df, "payload", "id")
    assert {row[0]: row[1:] for row in rows(keyed_df)} == cases


def test_split_key_value_splits_on_first_separator_only(spark):
    cases = {
        "k||a||b": ("k", "a||b"),
        "||": ("", ""),
        " k || v": (" k ", " v"),
        "a|b": (None, "a|b"),
    }
    lines_df = create_df(spark, "line string", [(line,) for line in cases]).repartition(
        1
    )
    split_df = transforms.split_key_value(lines_df, "line", "||")
    assert {row[0]: row[1:] for row in rows(split_df)} == cases


def test_record_handler_can_emit_skip_or_fail(spark):
    def handler(record):
        if record["n"] == 1:
            return None
        return {"share": "not a number" if record["n"] == 2 else 12 // record["n"]}

    numbers_df = create_df(spark, "n int", [(0,), (1,), (2,), (3,), (4,)]).repartition(
        1
    )
    processed_df = process_records(
        reject_where(numbers_df, "n = 4", "earlier", ""), ["n"], handler, "share int"
    )
    assert rows(processed_df, "n", "emitted.share", "rejection.reason") == [
        (0, None, "handler_failed"),
        (1, None, None),
        (2, None, "handler_failed"),
        (3, 4, None),
        (4, None, "earlier"),
    ]
