"""Decode JSON and delimited payloads against a declared schema.

Decoders never drop or fail on a record. They add the typed columns and ``rejection``, which is
null for a valid record and otherwise holds a ``reason`` code and a human-readable ``detail``.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.functions.json import CaseInsensitiveJson, Json, quote_numbers
from millrace.functions.sql import case_when, identifier, literal, struct
from millrace.functions.text import parse_as, split_literal
from millrace.operators.projection import compute_once, extend

ACCEPTED = "rejection IS NULL"
REJECTED = "rejection IS NOT NULL"

_REJECTION_TYPE = "struct<reason: string, detail: string>"
NO_REJECTION = f"CAST(NULL AS {_REJECTION_TYPE})"

# Spark's parsers ignore trailing content after the first value. To verify that the text is exactly
# one value, parse "[<text>, <sentinel>]" and check that the sentinel is the second element. The
# sentinel is random and never persisted, so a payload cannot spoof it.
_END_SENTINEL = secrets.token_hex(12)

DOCUMENT = Json("_document", root="$[0]")
_CASE_INSENSITIVE_DOCUMENT = CaseInsensitiveJson("_document")


@dataclass(frozen=True)
class Field:
    """A column definition in a declared schema.

    ``path`` is the JSON path and defaults to ``name``. ``coerce`` accepts quoted numbers for
    numeric fields, and numbers for string fields with their original formatting preserved. An
    unparseable value becomes null, or rejects the record if the field is ``checked``. A
    ``required`` field rejects the record for both unparseable and missing values.
    """

    name: str
    type: str = "string"
    path: str | None = None
    coerce: bool = False
    checked: bool = False
    required: bool = False

    @property
    def source(self) -> str:
        return self.path or self.name


def rejection(reason: str, detail: str) -> str:
    """Build a SQL expression for the ``rejection`` column."""
    return f"CAST({struct(literal(reason), literal(detail))} AS {_REJECTION_TYPE})"


NOT_JSON_OBJECT = rejection(
    "not_json_object", "the payload is not one whole JSON object"
)


def reject_where(
    rows: DataFrame, condition: str, reason: str, detail: str
) -> DataFrame:
    """Mark rows matching ``condition`` as rejected, preserving any existing rejection."""
    rejection_expr = f"if({condition}, {rejection(reason, detail)}, NULL)"
    if "rejection" in rows.columns:
        rejection_expr = f"coalesce(rejection, {rejection_expr})"
    return extend(rows, rejection=rejection_expr)


def split_rejected(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into accepted and rejected DataFrames, with each row in exactly one."""
    return rows.filter(ACCEPTED).drop("rejection"), rows.filter(REJECTED)


def parse_json(rows: DataFrame, text: str) -> DataFrame:
    """Parse ``text`` once per row into the column that ``DOCUMENT`` reads.

    The document is null unless the text is exactly one JSON value.
    """
    column = DOCUMENT.column
    wrapped_json = f"""concat('[', {text}, ',"{_END_SENTINEL}"]')"""
    parsed = compute_once(rows, column, f"try_parse_json({wrapped_json})")
    is_single_value = f"try_variant_get({column}, '$[1]', 'string') = '{_END_SENTINEL}'"
    return extend(parsed, **{column: f"if({is_single_value}, {column}, NULL)"})


def _parse_json_case_insensitive(rows: DataFrame, text: str) -> DataFrame:
    # Unlike a VARIANT, a map preserves key order, needed to resolve keys that differ only in case.
    column = _CASE_INSENSITIVE_DOCUMENT.column
    objects = f"""from_json(
        concat('[', {text}, ',{{"{_END_SENTINEL}":0}}]'), 'array<map<string,variant>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    first = f"get({column}, 0)"
    second = f"get({column}, 1)"
    is_single_object = (
        f"{first} IS NOT NULL AND map_contains_key({second}, '{_END_SENTINEL}')"
    )
    normalized = f"if({is_single_object}, {_lowercase_keys(first)}, NULL)"
    return extend(compute_once(rows, column, objects), **{column: normalized})


def _lowercase_keys(map_expr: str) -> str:
    return struct(
        names=f"reverse(transform(map_keys({map_expr}), name -> lower(name)))",
        values=f"reverse(map_values({map_expr}))",
    )


def read_fields(
    fields: Sequence[Field], parent_path: str = "", document: Json = DOCUMENT
) -> dict:
    """Map each field name to an expression extracting it from the object at ``parent_path``."""
    prefix = f"{parent_path}." if parent_path else ""
    return {f.name: document.typed(prefix + f.source, f.type, f.coerce) for f in fields}


def read_object(fields: Sequence[Field], path: str) -> str:
    """Build a struct expression of ``fields`` from the object at ``path``; null if no object."""
    return (
        f"if({DOCUMENT.is_object(path)}, {struct(**read_fields(fields, path))}, NULL)"
    )


def _field_checks(field: Field, is_present: str) -> list[tuple[str, str]]:
    is_null = f"{identifier(field.name)} IS NULL"
    checks = []
    if field.checked or field.required:
        wrong_type = rejection(
            "wrong_type", f"{field.source} is not of type {field.type}"
        )
        checks.append((f"{is_null} AND {is_present}", wrong_type))
    if field.required:
        checks.append(
            (is_null, rejection("missing_field", f"{field.source} has no value"))
        )
    return checks


def decode_json(
    rows: DataFrame, text: str, fields: Sequence[Field], *, ignore_case: bool = False
) -> DataFrame:
    """Extract ``fields`` from the JSON object in ``text``, ignoring undeclared fields."""
    quoted = quote_numbers(text)
    if ignore_case:
        parsed = _parse_json_case_insensitive(rows, text)
        document = _CASE_INSENSITIVE_DOCUMENT
        raw_document = CaseInsensitiveJson(
            _lowercase_keys(f"from_json({quoted}, 'map<string,variant>')")
        )
    else:
        parsed = parse_json(rows, text)
        document = DOCUMENT
        raw_document = Json(f"try_parse_json({quoted})")
    values = read_fields(fields, document=document)
    checks = [(f"NOT {document.is_object()}", NOT_JSON_OBJECT)]
    for field in fields:
        checks += _field_checks(field, document.is_present(field.source))
        if field.coerce and field.type == "string":
            # Reparse only the rare payloads where a number may lose its original formatting.
            is_lossy = document.may_lose_spelling(field.source)
            raw_text = raw_document.text(field.source)
            values[field.name] = f"if({is_lossy}, {raw_text}, {values[field.name]})"
    typed = extend(parsed, **values)
    return extend(typed, rejection=case_when(checks)).drop(document.column)


def decode_trusted_json(
    rows: DataFrame, text: str, fields: Sequence[Field]
) -> DataFrame:
    """Extract top-level ``fields`` from JSON known to match them, skipping validation for speed."""
    schema = ", ".join(f"{identifier(field.source)} {field.type}" for field in fields)
    parsed = extend(rows, _message=f"from_json({text}, {literal(schema)})")
    values = {field.name: f"_message.{identifier(field.source)}" for field in fields}
    return extend(parsed, **values).drop("_message")


def decode_delimited(
    rows: DataFrame,
    text: str,
    fields: Sequence[Field],
    *,
    separator: str = ",",
    ragged: bool = False,
) -> DataFrame:
    """Extract ``fields`` by position from an unquoted delimited line. Empty fields become null.

    Lines with the wrong field count are rejected unless ``ragged`` is set, in which case missing
    fields are null and extra fields are ignored.
    """
    values, checks = {}, []
    if not ragged:
        wrong_field_count = rejection(
            "wrong_field_count", f"expected {len(fields)} fields"
        )
        checks.append((f"NOT array_size(_cells) <=> {len(fields)}", wrong_field_count))
    for position, field in enumerate(fields):
        cell = f"get(_cells, {position})"
        is_string = field.type == "string"
        values[field.name] = (
            f"nullif({cell}, '')" if is_string else parse_as(cell, field.type)
        )
        checks += _field_checks(field, f"{cell} != ''")
    typed = extend(
        compute_once(rows, "_cells", split_literal(text, separator)), **values
    )
    return extend(typed, rejection=case_when(checks, NO_REJECTION)).drop("_cells")


def encode_delimited(columns: Sequence[str], separator: str = ",") -> str:
    """Build the inverse expression of ``decode_delimited``. Separators in values aren't escaped."""
    cells = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    return f"concat_ws({literal(separator)}, {cells})"
