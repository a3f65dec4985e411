import json
import random
from datetime import date, datetime

import pytest

from millrace.functions import avro
from millrace.operators.avro import decode_avro
from millrace.plans.topics.contents import PERSON_SCHEMAS
from millrace.streaming.avro_topics import AvroFormat
from tests.support import create_df, get_physical_plan, rows

RECORD_SCHEMA = """n bigint, small int, real double, text string, data binary, flag boolean, day date,
    time timestamp, inner struct<a: string, b: bigint>, items array<struct<tag: string>>"""

EDGE_NUMBERS = [
    sign * 2**bit + offset
    for bit in range(63)
    for sign in (1, -1)
    for offset in (0, -1)
]


def samples(spark):
    common_values = (
        -7,
        38.2214,
        "é" * 100,
        b"\x00\xff",
        True,
        date(1969, 1, 1),
        datetime(2024, 10, 25),
    )
    records = [
        (n, *common_values, {"a": "x", "b": None}, [{"tag": "t"}, None])
        for n in EDGE_NUMBERS
    ]
    records.append((-(2**63), 2**31 - 1, -0.0, "", b"", False, None, None, None, []))
    records.append((2**63 - 1, None, 5e-324, "a" * 20_000, *[None] * 6))
    records.append((None, None, float("-inf"), *[None] * 7))
    return create_df(
        spark, RECORD_SCHEMA, {row[0]: row for row in records}.values()
    ).repartition(1)


def test_encode_decode_round_trip(spark):
    source_df = samples(spark)
    schemas = {300: avro.to_avro_schema(source_df.schema, "Sample")}
    messages_df = source_df.selectExpr(
        f"{avro.encode_framed_record(source_df.schema, 300)} AS message"
    )
    assert rows(
        decode_avro(messages_df, "message", schemas, RECORD_SCHEMA), "record.*"
    ) == rows(source_df)


def test_encoding_matches_java_avro_library(spark):
    source_df = samples(spark)
    java_avro = spark._jvm.org.apache.avro
    schema = java_avro.Schema.Parser().parse(
        json.dumps(avro.to_avro_schema(source_df.schema, "Sample"))
    )
    reader = java_avro.generic.GenericDatumReader(schema)
    writer = java_avro.generic.GenericDatumWriter(schema)
    messages = [
        message
        for (message,) in rows(
            source_df, avro.encode_framed_record(source_df.schema, 258)
        )
    ]
    assert {message[:5] for message in messages} == {b"\x00\x00\x00\x01\x02"}
    bodies = b"".join(message[5:] for message in messages)
    output = spark._jvm.java.io.ByteArrayOutputStream()
    decoder = java_avro.io.DecoderFactory.get().binaryDecoder(bodies, None)
    encoder = java_avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
    for _ in messages:
        writer.write(reader.read(None, decoder), encoder)
    assert bytes(output.toByteArray()) == bodies


def test_decode_reports_status_for_each_error_type(spark):
    # Synthetic messages, most of them intentionally malformed.
    name_fields = b"\x021\x06Ann\x00"
    cases = {
        None: ("tombstone", None, None),
        b"\x00\x00\x00\x01": ("bad_frame", None, None),
        b"\x01\x00\x00\x00\x01" + name_fields: ("bad_frame", None, None),
        b"\x00\xff\xff\xff\xff" + name_fields: ("unknown_schema", -1, None),
        b"\x00\x00\x00\x00\x01": ("bad_body", 1, None),
        b"\x00\x00\x00\x00\x01\x01" + name_fields: ("bad_body", 1, None),
        b"\x00\x00\x00\x00\x01\x02\xff\x00\x00": ("bad_body", 1, None),
        b"\x00\x00\x00\x00\x01" + b"\xfe" * 9 + b"\x01": ("bad_body", 1, None),
        b"\x00\x00\x00\x00\x02" + name_fields + b"\x04": ("bad_body", 2, None),
        b"\x00\x00\x00\x00\x03"
        + name_fields
        + b"\x00\x02\xff\xff\xff\xff\x7f": ("bad_body", 3, None),
        b"\x00\x00\x00\x00\x01"
        + name_fields
        + b"++": ("ok", 1, {"firstName": "Ann", "birthYear": None}),
        b"\x00\x00\x00\x00\x03"
        + name_fields
        + b"\x00\x02\x80\x1f": (
            "ok",
            3,
            {"firstName": "Ann", "birthYear": 1984},
        ),
    }
    messages_df = create_df(spark, "message binary", [(message,) for message in cases])
    decoded_df = decode_avro(
        messages_df, "message", PERSON_SCHEMAS, "firstName string, birthYear int"
    )
    actual = rows(decoded_df, "message", "status", "schema_id", "record")
    assert {row[0]: row[1:] for row in actual} == cases


def test_decodes_enums_maps_and_named_types(spark):
    level_enum = {"type": "enum", "name": "example.Level", "symbols": ["LOW", "HIGH"]}
    field_types = {
        "first": level_enum,
        "second": "example.Level",
        "sizes": {"type": "map", "values": "int"},
        "at": {"type": "long", "logicalType": "timestamp-millis"},
    }
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    schemas = {1: {"type": "record", "name": "Levels", "fields": fields}}
    message = (
        b"\x00\x00\x00\x00\x01" + b"\x02\x00" + b"\x01\x06\x02k\x0e\x00" + b"\xd0\x0f"
    )
    output_schema = "first string, second string, sizes map<string, int>, at timestamp"
    decoded_df = decode_avro(
        create_df(spark, "message binary", [(message,)]),
        "message",
        schemas,
        output_schema,
    )
    assert rows(decoded_df, "record.*") == [
        ("HIGH", "LOW", [("k", 7)], datetime(1970, 1, 1, 0, 0, 1))
    ]


def test_truncated_and_corrupted_messages_do_not_fail_batch(spark):
    source_df, rng = samples(spark), random.Random(0)
    [(valid_message,)] = rows(
        source_df.filter("n = 1024"), avro.encode_framed_record(source_df.schema, 1)
    )
    # Intentionally malformed messages.
    truncated = [(valid_message[:size], True) for size in range(5, len(valid_message))]
    corrupted = [(prefix + rng.randbytes(40), False) for prefix, _ in truncated * 10]
    messages_df = create_df(
        spark,
        "message binary, cut boolean",
        [*truncated, *corrupted, (valid_message, None)],
    )
    schemas = {1: avro.to_avro_schema(source_df.schema, "Sample")}
    actual = set(
        rows(
            decode_avro(messages_df, "message", schemas, RECORD_SCHEMA), "cut", "status"
        )
    )
    assert actual - {(False, "ok")} == {
        (None, "ok"),
        (True, "bad_body"),
        (False, "bad_body"),
    }


def test_decodes_fixed_type_and_fails_fast_on_recursive_schema(spark):
    def decode(avro_type):
        schema = {
            "type": "record",
            "name": "Node",
            "fields": [{"name": "v", "type": avro_type}],
        }
        return decode_avro(
            create_df(spark, "m binary", [(b"\0\0\0\0\1abc",)]),
            "m",
            {1: schema},
            "v binary",
        )

    assert rows(decode({"type": "fixed", "name": "Two", "size": 2}), "record.v") == [
        (b"ab",)
    ]
    with pytest.raises(ValueError, match="Node"):
        decode(["null", "Node"])


def test_avro_format_decodes_natively_and_matches_generic_decoder(spark):
    source_df = samples(spark).drop("items")
    rng = random.Random(0)
    avro_format = AvroFormat("Sample", 300, source_df.schema.toDDL())
    valid_messages = [message for (message,) in rows(source_df, avro_format.message())]
    [(base_message,)] = rows(source_df.filter("n = 1024"), avro_format.message())
    # Synthetic, intentionally malformed messages.
    truncated = [base_message[:size] for size in range(len(base_message))]
    corrupted = [
        prefix + rng.randbytes(1) + base_message[len(prefix) + 1 :]
        for prefix in truncated * 10
    ]
    records = enumerate(
        [*valid_messages, *truncated, *corrupted, base_message + b"++", None]
    )
    messages_df = create_df(spark, "place int, msg_value binary", records)
    decoded_df = avro_format.decode(messages_df)
    assert "Python" not in get_physical_plan(decoded_df)
    generic_df = decode_avro(
        messages_df, "msg_value", {300: avro_format.schema}, avro_format.columns
    )
    expected_df = generic_df.select(*messages_df.columns, "record.*")
    assert decoded_df.dtypes == expected_df.dtypes
    compare_exprs = ["place", *(f"hex(string(`{name}`))" for name in source_df.columns)]
    assert rows(decoded_df, *compare_exprs) == rows(expected_df, *compare_exprs)
    assert rows(
        decoded_df.filter(f"place < {len(valid_messages)}").select(source_df.columns)
    ) == rows(source_df)


def test_decodes_nested_null_records_and_padded_varints(spark):
    avro_format = AvroFormat(
        "Nested", 1, "a struct<b: struct<c: bigint>, d: string>, e bigint"
    )
    # Synthetic messages; the last two are intentionally malformed.
    cases = [
        ("00 0202", (None, 1)),
        ("02 00 020278 00", ({"b": None, "d": "x"}, None)),
        ("02 02 028001 00 0201", ({"b": {"c": 64}, "d": None}, -1)),
        ("8200 8000 02820078 028400", ({"b": None, "d": "x"}, 2)),
        ("02 00 020278 0280", (None, None)),
        ("02 00 020278 04", (None, None)),
    ]
    messages = enumerate(bytes.fromhex(f"0000000001 {body}") for body, _ in cases)
    decoded_df = avro_format.decode(
        create_df(spark, "place int, msg_value binary", messages).repartition(1)
    )
    assert [row[1:] for row in rows(decoded_df, "place", "a", "e")] == [
        row for _, row in cases
    ]
