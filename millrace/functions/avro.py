"""Avro binary encoding as column expressions, for sessions without the spark-avro package.

Every field and every array element is a union of null and its type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from millrace.functions.sql import identifier

_AVRO_TYPES = {
    BooleanType: "boolean",
    IntegerType: "int",
    LongType: "long",
    DoubleType: "double",
    StringType: "string",
    BinaryType: "bytes",
    DateType: {"type": "int", "logicalType": "date"},
    TimestampType: {"type": "long", "logicalType": "timestamp-micros"},
}


def to_avro_schema(data_type: DataType, name: str) -> dict | str:
    """Convert a Spark type to the Avro schema that ``encode_framed_record`` writes it with."""
    match data_type:
        case StructType():
            fields = [
                {
                    "name": field.name,
                    "type": [
                        "null",
                        to_avro_schema(field.dataType, f"{name}_{field.name}"),
                    ],
                    "default": None,
                }
                for field in data_type
            ]
            return {"type": "record", "name": name, "fields": fields}
        case ArrayType():
            return {
                "type": "array",
                "items": ["null", to_avro_schema(data_type.elementType, name)],
            }
    if type(data_type) not in _AVRO_TYPES:
        raise TypeError(f"cannot write {data_type.simpleString()} as Avro")
    return _AVRO_TYPES[type(data_type)]


def encode_framed_record(schema: StructType, schema_id: int) -> str:
    """Encode the ``schema`` columns in Confluent wire format: magic byte 0, schema id, record."""
    fields = (
        _encode_nullable(identifier(field.name), field.dataType) for field in schema
    )
    return f"concat(X'00{schema_id:08X}', {', '.join(fields)})"


def _encode_nullable(value: str, data_type: DataType) -> str:
    return f"coalesce(concat(X'02', {_encode(value, data_type)}), X'00')"


def _encode(value: str, data_type: DataType) -> str:
    """Encode a value as Avro binary. Null input returns null."""
    match data_type:
        case BooleanType():
            return _encode_byte(f"int({value})")
        case IntegerType() | LongType():
            return _encode_long(value)
        case DateType():
            return _encode_long(f"unix_date({value})")
        case TimestampType():
            return _encode_long(f"unix_micros({value})")
        case DoubleType():
            bits = f"bigint(java_method('java.lang.Double', 'doubleToRawLongBits', {value}))"
            little_endian = (
                f"bigint(java_method('java.lang.Long', 'reverseBytes', {bits}))"
            )
            return f"if({value} IS NULL, NULL, lpad(unhex(hex({little_endian})), 8, X'00'))"
        case StringType() | BinaryType():
            return (
                f"concat({_encode_length(f'octet_length({value})')}, binary({value}))"
            )
        case ArrayType():
            item = _encode_nullable("item", data_type.elementType)
            items = f"unhex(array_join(transform({value}, item -> hex({item})), ''))"
            block = f"concat({_encode_length(f'array_size({value})')}, {items}, X'00')"
            return f"if(array_size({value}) = 0, X'00', {block})"
        case StructType():
            fields = (
                _encode_nullable(f"{value}.{identifier(f.name)}", f.dataType)
                for f in data_type
            )
            return f"if({value} IS NULL, NULL, concat({', '.join(fields)}))"
    raise TypeError(f"cannot write {data_type.simpleString()} as Avro")


def _encode_byte(value_7bit: str) -> str:
    return f"binary(char({value_7bit}))"


def _encode_long(value: str) -> str:
    zigzag = f"(shiftleft(bigint({value}), 1) ^ shiftright(bigint({value}), 63))"
    return _encode_varint(
        zigzag, f"concat({_groups(zigzag, 0, 5)}, {_groups(zigzag, 5, 4)})"
    )


def _encode_length(length: str) -> str:
    zigzag = f"shiftleft(bigint({length}), 1)"
    return f"if({length} < 64, {_encode_byte(zigzag)}, {_encode_varint(zigzag, _groups(zigzag, 0, 4))})"


def _groups(bits: str, start: int, count: int) -> str:
    """Encode a range of 7-bit groups, least significant first, with the continuation bit set."""
    shifted = []
    for index in range(count):
        source_bit = 7 * (start + index)
        target_bit = 8 * (count - 1 - index)
        shift = "shiftleft" if target_bit > source_bit else "shiftright"
        shifted.append(
            f"{shift}({bits} & {127 << source_bit}L, {abs(target_bit - source_bit)})"
        )
    return f"unhex(hex({' | '.join(shifted)} | {int('80' * count, 16)}L))"


def _encode_varint(bits: str, groups: str) -> str:
    """Encode a varint: the required continuation ``groups``, then the most significant group."""
    n_leading = f"int((octet_length(bin({bits})) - 1) div 7)"
    last_byte = _encode_byte(f"shiftrightunsigned({bits}, 7 * {n_leading})")
    return f"concat(substring({groups}, 1, {n_leading}), {last_byte})"
