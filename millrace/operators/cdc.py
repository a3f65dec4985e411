"""Process change data capture (CDC) envelopes containing before and after row images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.sql import case_when, is_in, literal, struct
from millrace.operators.changelog import LOG_ORDER, get_first_rows, get_latest_rows
from millrace.operators.decoding import (
    DOCUMENT,
    NOT_JSON_OBJECT,
    Field,
    parse_json,
    read_object,
    rejection,
)
from millrace.operators.projection import extend, project

# Snapshot read, insert, update and delete.
OPERATIONS = ("r", "c", "u", "d")

# A redelivered event gets a new offset but keeps its log sequence number (LSN).
CHANGE_ORDER = ("lsn", *LOG_ORDER)


def parse_change_events(
    records: DataFrame,
    row_fields: Sequence[Field],
    *,
    envelope: str = "envelope",
    key: str = "id",
) -> DataFrame:
    """Parse each envelope into typed columns, with ``before`` and ``after`` as structs.

    ``rejection`` flags records without an operation, an LSN or an integer row ``key``, such as
    heartbeats. Columns that a query does not use are never extracted.
    """
    op = DOCUMENT.text("op")
    before_id, after_id = (
        DOCUMENT.integer(f"{image}.{key}") for image in ("before", "after")
    )
    events = extend(
        parse_json(records, envelope),
        op=op,
        row_id=f"if({op} = 'd', {before_id}, {after_id})",
        lsn=DOCUMENT.integer("source.lsn"),
        tx_id=DOCUMENT.integer("source.txId"),
        source_table=DOCUMENT.string("source.table"),
        is_snapshot=f"{DOCUMENT.string('source.snapshot')} <=> 'true'",
        committed_ms=DOCUMENT.integer("source.ts_ms"),
        captured_ms=DOCUMENT.integer("ts_ms"),
        before=read_object(row_fields, "before"),
        after=read_object(row_fields, "after"),
        after_json=DOCUMENT.text("after"),
    )
    checks = [
        (f"NOT {DOCUMENT.is_object()}", NOT_JSON_OBJECT),
        (
            f"{is_in('op', OPERATIONS)} IS NOT TRUE",
            rejection("no_change", "no known operation"),
        ),
        ("lsn IS NULL", rejection("missing_field", "no log position")),
        ("row_id IS NULL", rejection("missing_field", "no row id")),
    ]
    return extend(events, rejection=case_when(checks)).drop(DOCUMENT.column)


def deduplicate_events(
    events: DataFrame, keys: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate events by key and LSN, keeping the first delivery."""
    return get_first_rows(events, [*keys, "lsn"])


def last_changes(events: DataFrame, keys: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return the latest change per key, keeping deletes so older events cannot restore the row."""
    return get_latest_rows(events, keys, CHANGE_ORDER)


def unwrap(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the flattened after image, dropping delete events."""
    return events.filter("op != 'd'").selectExpr(*passthrough_cols, "after.*")


def apply_changes(events: DataFrame) -> DataFrame:
    """Reconstruct the current table state from a snapshot and subsequent changes."""
    return unwrap(
        last_changes(events.selectExpr("row_id", *CHANGE_ORDER, "op", "after"))
    )


def changed_columns(
    updates: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row for each of ``columns`` that differs between ``before`` and ``after``."""
    diff_structs = (
        struct(
            column_name=literal(column),
            old_value=f"string(before.{column})",
            new_value=f"string(after.{column})",
        )
        for column in columns
    )
    unpivoted = project(
        updates, *passthrough_cols, f"inline(array({', '.join(diff_structs)}))"
    )
    return unpivoted.filter("NOT old_value <=> new_value")
