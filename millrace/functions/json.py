"""Strictly typed accessors for parsed JSON.

``from_json`` and ``get_json_object`` accept trailing content, return partial results for truncated
documents and read any value as a string. Third-party feeds need the stricter parsing provided here.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from millrace.functions.sql import case_when, literal
from millrace.functions.text import INTEGER_TYPES, parse_as
from millrace.functions.times import parse_instant

# Predicates on the type name of a VARIANT. Objects and arrays never cast to a number anyway.
_STRING = "= 'STRING'"
_BOOLEAN = "= 'BOOLEAN'"
_INTEGER = "= 'BIGINT'"
_NUMBER = "NOT IN ('STRING', 'BOOLEAN')"
_STRING_OR_NUMBER = "RLIKE '^(STRING|BIGINT|DECIMAL|DOUBLE)'"


@dataclass(frozen=True)
class Json:
    """Expression builder for the VARIANT ``column``.

    A path consists of dot-separated field names, each with an optional array index, e.g.
    ``langs[0]``. The empty path refers to the value itself. A type mismatch returns null.
    """

    column: str
    root: str = "$"

    def _locate(self, path: str) -> tuple[str, str]:
        segments = (segment.partition("[") for segment in path.split(".") if segment)
        suffix = "".join(
            f'["{name}"]{bracket}{index}' for name, bracket, index in segments
        )
        return self.column, self.root + suffix

    def _get(self, path: str, data_type: str) -> str:
        variant, json_path = self._locate(path)
        return f"try_variant_get({variant}, {literal(json_path)}, '{data_type}')"

    def _is(self, path: str, type_predicate: str) -> str:
        return f"schema_of_variant({self._get(path, 'variant')}) {type_predicate}"

    def _get_if(self, path: str, type_predicate: str, data_type: str) -> str:
        return (
            f"if({self._is(path, type_predicate)}, {self._get(path, data_type)}, NULL)"
        )

    def string(self, path: str = "") -> str:
        return self._get_if(path, _STRING, "string")

    def boolean(self, path: str = "") -> str:
        return self._get_if(path, _BOOLEAN, "boolean")

    def integer(self, path: str = "", data_type: str = "bigint") -> str:
        """Extract a number that has no fraction or exponent and fits in ``data_type``."""
        return self._get_if(path, _INTEGER, data_type)

    def text(self, path: str = "") -> str:
        """Extract any non-null value as text: strings unquoted, other types as JSON."""
        return self._get(path, "string")

    def elements(self, path: str = "") -> str:
        """Extract a JSON array as an array of VARIANT values."""
        return self._get(path, "array<variant>")

    def members(self, path: str = "") -> str:
        """Extract a JSON object as a map from keys to VARIANT values."""
        return self._get(path, "map<string,variant>")

    def is_object(self, path: str = "") -> str:
        return f"({self._get(path, 'struct<_:boolean>')} IS NOT NULL)"

    def is_present(self, path: str = "") -> str:
        """Check whether the value exists and is not JSON null."""
        return f"({self.text(path)} IS NOT NULL)"

    def may_lose_spelling(self, path: str) -> str:
        """Check for a number whose original formatting may be lost in parsing, e.g. 1.50 or -0."""
        is_string_or_int = self._is(path, "IN ('STRING', 'BIGINT')")
        is_zero = f"{self.text(path)} = '0'"
        return f"if({is_string_or_int}, {is_zero}, {self._is(path, _STRING_OR_NUMBER)})"

    def typed(self, path: str, data_type: str, coerce: bool = False) -> str:
        """Extract a value as a Spark type. ``coerce`` converts between strings and numbers."""
        if data_type == "string":
            return self._get_if(
                path, _STRING_OR_NUMBER if coerce else _STRING, "string"
            )
        if data_type == "boolean":
            return self.boolean(path)
        if data_type == "timestamp":
            return parse_instant(self.text(path))
        if data_type in INTEGER_TYPES:
            type_matches = self._is(path, _INTEGER)
        elif data_type.startswith(("double", "decimal")):
            type_matches = self._is(path, _NUMBER)
        else:
            raise ValueError(f"JSON has no value of type {data_type}")
        cases = [(type_matches, self._get(path, data_type))]
        if coerce:
            cases.append(
                (self._is(path, _STRING), parse_as(self.text(path), data_type))
            )
        return case_when(cases)


class CaseInsensitiveJson(Json):
    """Like ``Json``, but top-level keys are matched case-insensitively.

    ``column`` is a struct of the object's lowercase ``names`` and ``values``, in reverse order.
    """

    def _locate(self, path: str) -> tuple[str, str]:
        name, _, subpath = path.partition(".")
        position = f"int(array_position({self.column}.names, {literal(name.lower())}))"
        return Json(f"get({self.column}.values, {position} - 1)")._locate(subpath)

    def is_object(self, path: str = "") -> str:
        return super().is_object(path) if path else f"({self.column} IS NOT NULL)"


def quote_numbers(text: str) -> str:
    """Convert every number in a valid JSON document to a quoted string."""
    prefix_pattern = r'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+'
    pattern = rf"\G({prefix_pattern})([-+.0-9eE]++)"
    return f"""regexp_replace({text}, {literal(pattern)}, '$1"$2"')"""


def may_contain_string(text: str, values: Iterable[str]) -> str:
    """Build a cheap prefilter for raw JSON that contains any of ``values`` as a string.

    It may give false positives, but avoids parsing most of the documents that cannot match.
    """
    values = list(values)
    all_safe_chars = all(
        char.isalnum() or char in " ._-" for value in values for char in value
    )
    needles = [*(f'"{value}"' for value in values), "\\u" if all_safe_chars else "\\"]
    return (
        "("
        + " OR ".join(f"contains({text}, {literal(needle)})" for needle in needles)
        + ")"
    )


def to_json_string(value: str, keep_nulls: bool = True) -> str:
    """Serialize a struct or map to a JSON string."""
    return f"to_json({value}, map('ignoreNullFields', '{str(not keep_nulls).lower()}'))"
