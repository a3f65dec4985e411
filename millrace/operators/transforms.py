"""Chainable single message transforms.

A record has a ``msg_key`` and a ``msg_value``. The value is a struct if the topic has a schema,
and otherwise a map from field names to VARIANT values, as produced by ``parse_json_value``. A
chain of any length runs as projections within one stage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.json import to_json_string
from millrace.functions.records import last_header
from millrace.functions.sql import case_when, identifier, is_in, literal, struct
from millrace.functions.text import capture, split_literal
from millrace.operators.decoding import DOCUMENT, NOT_JSON_OBJECT, parse_json
from millrace.operators.projection import extend

Transform = Callable[[DataFrame], DataFrame]


def chain(records: DataFrame, steps: Sequence[tuple[str, Transform]]) -> DataFrame:
    """Apply transforms in order. If one fails analysis, raise a ``ValueError`` with its name."""
    for name, transform in steps:
        try:
            records = transform(records)
        except AnalysisException as error:
            raise ValueError(
                f"the transform {name!r} does not fit its records"
            ) from error
    return records


def parse_json_value(records: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into a ``msg_value`` map, rejecting values that are not JSON objects."""
    parsed = parse_json(extend(records, _text=json_col), "_text")
    with_fields = extend(parsed, _fields=DOCUMENT.members()).drop(DOCUMENT.column)
    rejection = f"if(_fields IS NULL, {NOT_JSON_OBJECT}, NULL)"
    return extend(with_fields, msg_value="_fields", rejection=rejection)


def serialize_json_value(records: DataFrame) -> DataFrame:
    """Serialize a parsed ``msg_value`` to JSON, preserving the original text if unchanged."""
    serialized = to_json_string("msg_value")
    value_expr = f"if({serialized} = {to_json_string('_fields')}, _text, {serialized})"
    return extend(records, msg_value=value_expr).drop("_text", "_fields")


def _has_schema(records: DataFrame, column: str = "msg_value") -> bool:
    return isinstance(records.schema[column].dataType, StructType)


def _get(records: DataFrame, field: str, column: str = "msg_value") -> str:
    if _has_schema(records, column):
        return f"{column}.{identifier(field)}"
    return f"try_element_at({column}, {literal(field)})"


def _drop_fields_expr(fields: Sequence[str]) -> str:
    return f"map_filter(msg_value, (name, value) -> NOT {is_in('name', fields)})"


def _set_field(records: DataFrame, field: str, value: str) -> DataFrame:
    if _has_schema(records):
        updated = F.col("msg_value").withField(identifier(field), F.expr(value))
        return records.withColumn("msg_value", updated)
    new_entry = f"map({literal(field)}, CAST({value} AS variant))"
    return extend(
        records, msg_value=f"map_concat({_drop_fields_expr([field])}, {new_entry})"
    )


def header_to_field(header: str, field: str) -> Transform:
    """Copy the last header with the given name into a field."""
    return lambda records: _set_field(records, field, last_header(header))


def regex_to_field(source_field: str, pattern: str, target_field: str) -> Transform:
    """Extract a regex capture from ``source_field`` into ``target_field``, or null if no match."""
    return lambda records: _set_field(
        records,
        target_field,
        capture(f"string({_get(records, source_field)})", pattern),
    )


def value_to_key(*fields: str) -> Transform:
    """Set the key to a struct of the given value fields."""
    return lambda records: extend(
        records, msg_key=struct(**{field: _get(records, field) for field in fields})
    )


def extract_field(column: str, field: str) -> Transform:
    """Replace ``msg_key`` or ``msg_value`` with one of its fields."""
    return lambda records: extend(records, **{column: _get(records, field, column)})


def drop_fields(*fields: str) -> Transform:
    """Remove fields from the value. With a schema, ``a.b`` refers to a nested field."""

    def transform(records: DataFrame) -> DataFrame:
        if _has_schema(records):
            return records.withColumn(
                "msg_value", F.col("msg_value").dropFields(*fields)
            )
        return extend(records, msg_value=_drop_fields_expr(fields))

    return transform


def rename_fields(new_names: Mapping[str, str]) -> Transform:
    """Rename value fields sequentially, in mapping order."""

    def transform(records: DataFrame) -> DataFrame:
        for old, new in new_names.items():
            records = drop_fields(old)(_set_field(records, new, _get(records, old)))
        return records

    return transform


def key_by_json_field(records: DataFrame, payload_col: str, path: str) -> DataFrame:
    """Set ``msg_key`` from a string or integer field in a JSON payload.

    ``outcome`` is ``matched``, ``unmatched`` (no such field) or ``failure`` (invalid JSON).
    """
    key = f"coalesce(string({DOCUMENT.integer(path)}), {DOCUMENT.string(path)})"
    keyed = extend(parse_json(records, payload_col), msg_key=key)
    branches = [
        (f"{DOCUMENT.column} IS NULL", "'failure'"),
        ("msg_key IS NULL", "'unmatched'"),
    ]
    return extend(keyed, outcome=case_when(branches, "'matched'")).drop(DOCUMENT.column)


def key_by_regex(records: DataFrame, text_col: str, pattern: str) -> DataFrame:
    """Set ``msg_key`` from a regex capture; ``outcome`` indicates whether it matched."""
    keyed = extend(records, msg_key=capture(text_col, pattern))
    return extend(keyed, outcome="if(msg_key IS NULL, 'unmatched', 'matched')")


def split_key_value(records: DataFrame, text_col: str, separator: str) -> DataFrame:
    """Split text into ``msg_key`` and ``msg_value`` at the first separator, if there is one."""
    if not separator:
        raise ValueError("the separator must not be empty")
    parts = split_literal(text_col, separator, limit=2)
    return extend(
        records,
        msg_key=f"try_element_at({parts}, -2)",
        msg_value=f"element_at({parts}, -1)",
    )
