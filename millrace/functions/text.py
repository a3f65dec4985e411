"""Expressions for parsing and transforming strings and binary data."""

from __future__ import annotations

from collections.abc import Iterable

from millrace.functions.sql import literal

INTEGER = r"-?[0-9]++"
NUMBER = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
INTEGER_TYPES = ("int", "bigint")

_WORD = r"\p{L}\p{Nd}"

# Search indexes omit the exact-match keyword for strings with more code points than this.
KEYWORD_LENGTH = 256


def escape_regex(text: str) -> str:
    """Escape regex metacharacters so that ``text`` matches literally."""
    return "".join("\\" + char if char in r"\.^$|?*+()[]{}" else char for char in text)


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def matches(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches the entire string."""
    return f"({text} RLIKE {literal(anchor_pattern(pattern))})"


def capture(text: str, pattern: str) -> str:
    """Extract group 1 of the first match, or null if there is none. An empty group stays empty."""
    regex = literal(pattern)
    return f"if({text} RLIKE {regex}, regexp_extract({text}, {regex}, 1), NULL)"


def parse_as(text: str, data_type: str) -> str:
    """Parse a string as ``data_type``.

    Numeric parsing is stricter than a cast, which also accepts ``' 7 '``, ``'1d'`` and ``'NaN'``.
    """
    if data_type == "string":
        return text
    converted = f"try_cast({text} AS {data_type})"
    if data_type in INTEGER_TYPES:
        return f"if({matches(text, INTEGER)}, {converted}, NULL)"
    if data_type.startswith(("double", "decimal")):
        return f"if({matches(text, NUMBER)}, {converted}, NULL)"
    return converted


def split_literal(text: str, separator: str, limit: int = -1) -> str:
    """Split on a literal separator into at most ``limit`` parts."""
    return f"split({text}, {literal(escape_regex(separator))}, {limit})"


def piece(text: str, separator: str, position: int) -> str:
    """Split on a literal separator and return the part at 1-based ``position``, or null."""
    return f"get({split_literal(text, separator, position + 1)}, {position - 1})"


def split_lines(text: str) -> str:
    """Split a string on LF or CRLF line endings."""
    return rf"split(replace({text}, '\r\n', '\n'), '\n', -1)"


def concat_non_null(*parts: str) -> str:
    """Concatenate the parts, treating nulls as empty strings."""
    return f"concat_ws('', {', '.join(parts)})"


def delete_whitespace(text: str) -> str:
    """Remove all whitespace except non-breaking spaces."""
    return rf"regexp_replace({text}, '\\p{{javaWhitespace}}+', '')"


def to_keyword(text: str) -> str:
    """Return the string if it is short enough for exact-match search, otherwise null."""
    return f"if(char_length({text}) <= {KEYWORD_LENGTH}, {text}, NULL)"


def find_keywords(text: str, keywords: Iterable[str]) -> str:
    """Return the ``keywords`` found as whole words (ignoring ASCII case), lowercased and sorted."""
    match_exprs = []
    for word in sorted({keyword.lower() for keyword in keywords}):
        # Java's lookbehind would see only half of the surrogate pair for a letter above U+FFFF.
        pattern = rf"(?:\A|[^{_WORD}])(?i:{escape_regex(word)})(?![{_WORD}])"
        match_exprs.append(
            f"if({text} RLIKE {literal(pattern)}, {literal(word)}, NULL)"
        )
    return f"array_except(array({', '.join(match_exprs)}), array(string(NULL)))"


def decode_utf8(data: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(string({data}))"


def try_decode_utf8(data: str) -> str:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return f"try_validate_utf8(string({data}))"


def substring_by_bytes(text: str, start: str, end: str) -> str:
    """Extract the substring between two 0-based UTF-8 byte offsets, with ``end`` exclusive.

    Returns null if the span is empty, is out of bounds or splits a multi-byte character.
    """
    in_range = f"0 <= {start} AND {start} < {end} AND {end} <= octet_length({text})"
    span = try_decode_utf8(f"substring(binary({text}), {start} + 1, {end} - {start})")
    return f"if({in_range}, {span}, NULL)"


def to_hex(data: str) -> str:
    """Encode bytes as lowercase hexadecimal."""
    return f"lower(hex({data}))"


def to_base64(data: str) -> str:
    """Encode bytes as padded base64, without the line breaks that Spark inserts."""
    return rf"replace(base64({data}), '\r\n', '')"


def base64_to_text(encoded: str) -> str:
    """Decode base64 to a string, returning null if the decoded bytes are not valid UTF-8."""
    return try_decode_utf8(f"try_to_binary({encoded}, 'base64')")


def deterministic_uuid(*parts: str) -> str:
    """Derive a UUID from ``parts`` alone, so that replays produce the same value."""
    digest = (
        f"sha2(to_json(array({', '.join(f'string({part})' for part in parts)})), 256)"
    )
    # The two fixed digits mark an application-defined (version 8) UUID.
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return f"regexp_replace({digest}, '{pattern}', '$1-$2-8$3-8$4-$5')"
