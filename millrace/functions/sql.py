"""Helpers for safely embedding Python values and identifiers in SQL."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(instant: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return (instant - EPOCH) // timedelta(microseconds=1)


def literal(value: object) -> str:
    """Render a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value!r}')"
        case bytes():
            return f"X'{value.hex()}'"
        case datetime():
            return f"timestamp_micros({epoch_micros(value)})"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            # An unescaped "${" would trigger Spark's variable substitution.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def identifier(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable[object]) -> str:
    """Build an array of SQL literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Check whether ``value`` is one of the literals in ``choices``."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def struct(*columns: str, **named_exprs: str) -> str:
    """Build a struct from existing columns followed by named expressions."""
    aliased = (f"{value} AS {identifier(name)}" for name, value in named_exprs.items())
    return f"struct({', '.join([*columns, *aliased])})"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise
