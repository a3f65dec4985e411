"""Expressions for reading the keys and headers of topic records."""

from __future__ import annotations

from millrace.functions.sql import literal
from millrace.functions.text import decode_utf8


def unquote_key(key: str) -> str:
    """Strip the enclosing double quotes that JSON producers add to a string key."""
    is_quoted = f"""char_length({key}) >= 2 AND startswith({key}, '"') AND endswith({key}, '"')"""
    return f"if({is_quoted}, substring({key}, 2, char_length({key}) - 2), {key})"


def long_key(key: str) -> str:
    """Decode an 8-byte big-endian key as a signed long. Any other length returns null."""
    high, low = (
        f"bigint(conv(hex(substring({key}, {offset}, 4)), 16, 10))" for offset in (1, 5)
    )
    return f"if(octet_length({key}) = 8, shiftleft({high}, 32) | {low}, NULL)"


def last_header(name: str, headers: str = "headers") -> str:
    """Return the string value of the last header whose key exactly matches ``name``."""
    matching_headers = f"filter({headers}, header -> header.key = {literal(name)})"
    return decode_utf8(f"try_element_at({matching_headers}, -1).value")


def partition_for(key: str, num_partitions: int, keyless: str) -> str:
    """Assign a partition by hashing the key, or the ``keyless`` expression if the key is null."""
    return f"pmod(if({key} IS NULL, hash({keyless}), hash({key})), {num_partitions})"
