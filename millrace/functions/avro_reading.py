"""Column expressions that decode the output of ``avro.encode_framed_record``.

Without arrays, a record is a fixed list of fields, each a union branch index followed by a value.
The scan is unrolled per field so that Spark can compile it. It validates the message and records a
cell for each non-null field: the ``number`` decoded during validation, if any, and the offset ``at``
of the bytes that follow. Values are decoded from the cells only for the columns a query uses.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql.types import (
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

from millrace.functions.sql import case_when, struct

_FIELD_KINDS = {
    BooleanType: "boolean",
    IntegerType: "int",
    LongType: "long",
    DoubleType: "double",
    StringType: "string",
    BinaryType: "bytes",
    DateType: "int",
    TimestampType: "long",
    StructType: "record",
}
# Avro types whose leading varint needs a range check.
_RANGE_CHECKED_KINDS = ("int", "string", "bytes")
# Matches a hex-encoded varint of at most 64 bits.
_VARINT = "^(?:(?:[89A-F].){0,8}[0-7].|(?:[89A-F].){9}0[01])"


def has_fixed_layout(schema: StructType) -> bool:
    """Check whether ``cells`` can parse records with this schema."""
    return all(kind for kind, _ in _flatten_fields(schema))


def cells(message: str, schema: StructType, schema_id: int) -> Iterator[dict[str, str]]:
    """Yield projections that, applied in order, collect a message's cells in ``_walked``.

    ``_walked`` is null if the message is corrupt or has a different schema id.
    """
    yield {
        "_at": f"if(substring({message}, 1, 5) = X'00{schema_id:08X}', 6, NULL)",
        "_walked": "cast(array() AS array<struct<at: int, number: bigint>>)",
    }
    for kind, parent in _flatten_fields(schema):
        branch = _decode_varint(message, "_at")
        if parent is not None:
            # The fields of a null record take up no bytes.
            branch = f"if(_walked[{parent}] IS NULL, {struct(at='_at', number='0L')}, {branch})"
        cell = (
            _decode_varint(message, "_branch.at")
            if kind in _RANGE_CHECKED_KINDS
            else "_branch"
        )
        end_cases = [
            ("_branch.number = 0", "_branch.at"),
            ("_branch.number = 1", _end(message, kind)),
        ]
        yield {"_branch": branch}
        yield {"_cell": f"if(_branch.number = 1, {cell}, NULL)"}
        yield {"_at": case_when(end_cases), "_walked": "concat(_walked, array(_cell))"}
    yield {"_walked": f"if(_at <= octet_length({message}) + 1, _walked, NULL)"}


def fields(
    message: str, cells_col: str, schema: StructType, index: int = 0
) -> dict[str, str]:
    """Map each field name to its decoding expression, given the ``cells`` in ``cells_col``."""
    values = {}
    for field in schema:
        value = _value(message, cells_col, field.dataType, index)
        values[field.name] = f"if({cells_col}[{index}] IS NULL, NULL, {value})"
        index += 1 + len(_flatten_fields(field.dataType))
    return values


def _flatten_fields(
    data_type: DataType, index: int | None = None
) -> list[tuple[str | None, int | None]]:
    """Flatten the fields of the type at ``index`` into ``(kind, parent index)`` pairs."""
    flattened = []
    start = 0 if index is None else index + 1
    for field in data_type if isinstance(data_type, StructType) else ():
        nested = _flatten_fields(field.dataType, start + len(flattened))
        flattened += [(_FIELD_KINDS.get(type(field.dataType)), index), *nested]
    return flattened


def _end(message: str, kind: str) -> str:
    """Return the offset just past the value of ``_cell``, or null if the value is invalid."""
    match kind:
        case "record":
            return "_cell.at"
        case "boolean":
            return f"if(substring({message}, _cell.at, 1) <= X'01', _cell.at + 1, NULL)"
        case "int":
            return "if(shiftright(_cell.number, 31) IN (0, -1), _cell.at, NULL)"
        case "long":
            return f"_cell.at + nullif(shiftright(length({_extract_varint_hex(message, '_cell.at')}), 1), 0)"
        case "double":
            return "_cell.at + 8"
    out_of_bounds = (
        f"_cell.number < 0 OR _cell.number > octet_length({message}) + 1 - _cell.at"
    )
    is_valid = (
        f"is_valid_utf8(string({_data(message, '_cell')}))"
        if kind == "string"
        else "true"
    )
    return case_when(
        [(out_of_bounds, "NULL"), (is_valid, "_cell.at + int(_cell.number)")]
    )


def _value(message: str, cells_col: str, data_type: DataType, index: int) -> str:
    cell = f"{cells_col}[{index}]"
    match data_type:
        case StructType():
            return struct(**fields(message, cells_col, data_type, index + 1))
        case BooleanType():
            return f"substring({message}, {cell}.at, 1) = X'01'"
        case IntegerType():
            return f"int({cell}.number)"
        case DateType():
            return f"date_from_unix_date(int({cell}.number))"
        case TimestampType():
            return f"timestamp_micros({_value(message, cells_col, LongType(), index)})"
        case DoubleType():
            hex_bytes = [
                f"hex(substring({message}, {cell}.at + {n}, 1))" for n in range(8)
            ]
            shifted = (
                f"shiftleft(bigint(conv({hex_bytes[n]}, 16, 10)), {8 * n})"
                for n in range(8)
            )
            bits = " | ".join(shifted)
            return (
                f"double(java_method('java.lang.Double', 'longBitsToDouble', {bits}))"
            )
        case StringType() | BinaryType():
            return f"{data_type.simpleString()}({_data(message, cell)})"
    return f"{_decode_varint(message, f'{cell}.at')}.number"


def _extract_varint_hex(message: str, offset: str) -> str:
    return f"regexp_extract(hex(substring({message}, {offset}, 10)), '{_VARINT}', 0)"


def _data(message: str, cell: str) -> str:
    return f"substring({message}, {cell}.at, int({cell}.number))"


def _decode_varint(message: str, offset: str) -> str:
    """Decode the zigzag varint at ``offset`` into a cell, or null if there is no valid varint."""

    def build_cell(size: str, zigzag: str) -> str:
        number = f"shiftrightunsigned({zigzag}, 1) ^ -({zigzag} & 1)"
        return struct(at=f"{offset} + {size}", number=number)

    first_byte = f"substring({message}, {offset}, 1)"
    size = "shiftright(length(_hex), 1)"
    group = (
        "shiftleft(bigint(conv(substring(_hex, 2 * _n + 1, 2), 16, 10)) & 127, 7 * _n)"
    )
    decoded = f"""aggregate(sequence(0, {size} - 1), 0L, (_bits, _n) -> _bits | {group},
        _bits -> {build_cell(size, "_bits")})"""
    single_byte = build_cell("1", f"bigint(ascii(string({first_byte})))")
    multi_byte = f"transform(array({_extract_varint_hex(message, offset)}), _hex -> if(_hex = '', NULL, {decoded}))[0]"
    return f"if({first_byte} < X'80', {single_byte}, {multi_byte})"
