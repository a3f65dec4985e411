"""Compute replay event times from gaps or offsets in seconds, or from absolute timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millrace.functions.sql import literal
from millrace.functions.text import matches
from millrace.functions.times import from_epoch, millis
from millrace.operators.joins import enrich, prepare_lookup_table
from millrace.operators.ordered import running_sum
from millrace.operators.projection import extend, summarize

_SECONDS = r"[0-9]++(?:\.[0-9]{1,3})?"


def _with_milliseconds(df: DataFrame, seconds_col: str) -> DataFrame:
    # Doubles hold whole milliseconds exactly far beyond the year 9999, and avoid overflow in sums.
    valid_df = df.filter(matches(seconds_col, _SECONDS))
    return extend(valid_df, _ms=f"rint(try_cast({seconds_col} AS double) * 1000)")


def _with_event_time(df: DataFrame, origin_ms: int) -> DataFrame:
    epoch_ms = f"try_cast({origin_ms} + _ms AS bigint)"
    return extend(df, event_time=from_epoch(epoch_ms, "millis")).drop("_ms")


def rebase_gaps(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gap_col: str,
    start: datetime,
) -> DataFrame:
    """Add ``event_time`` as ``start`` plus the cumulative gap per key. Invalid gaps are dropped."""
    elapsed = running_sum(_with_milliseconds(df, gap_col), keys, order, _ms="_ms")
    return _with_event_time(elapsed, millis(start))


def rebase_offsets(
    df: DataFrame,
    offset_col: str,
    start: datetime,
    seek: timedelta,
    *,
    keep_passed: bool = False,
) -> DataFrame:
    """Add ``event_time`` so that offset ``seek`` of the recording is replayed at ``start``.

    Earlier rows are dropped or, with ``keep_passed``, timestamped before ``start``.
    """
    events = _with_milliseconds(df, offset_col)
    if not keep_passed:
        events = events.filter(f"_ms >= {millis(seek)}")
    return _with_event_time(events, millis(start) - millis(seek))


def rebase_absolute(
    df: DataFrame, keys: Sequence[str], time_col: str, start: datetime | None = None
) -> DataFrame:
    """Add ``event_time`` and ``wait_ms``, each row's delay from the start of the replay.

    Rows before ``start`` or with a null timestamp are dropped. If ``start`` is omitted, each key
    starts at its own earliest timestamp.
    """
    events = extend(df, event_time=time_col).filter("event_time IS NOT NULL")
    if start is None:
        start_times = summarize(events, *keys, _start="min(event_time)")
        events = enrich(events, prepare_lookup_table(start_times), keys, "inner")
    else:
        events = extend(events, _start=literal(start)).filter("event_time >= _start")
    return extend(events, wait_ms="unix_millis(event_time) - unix_millis(_start)").drop(
        "_start"
    )
