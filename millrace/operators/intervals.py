"""Flatten overlapping intervals into a timeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.operators.ordered import running_count
from millrace.operators.projection import extend, project, summarize

_MAX_LONG = 2**63 - 1


def min_active_value(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum ``value`` of the active intervals for each key and each ``time`` at which
    an interval starts or ends, or null if none is active.

    Intervals are half-open integer ranges ``[start, end)``; a null ``end`` is unbounded. Values
    must be distinct per key. As in a segment tree, each interval is split into aligned segments of
    1, 2, 4, ... endpoints, and each endpoint looks up the segments covering it. This is O(n log n)
    and distributed across all tasks, whereas a range join would be quadratic for a hot key.
    """
    bounded = extend(intervals, end=f"coalesce(end, {_MAX_LONG})").filter("start < end")
    endpoints = project(bounded, *keys, "value", time="explode(array(start, end))")
    ranked = running_count(endpoints, keys, ["time", "value"], "rank")

    def explode_levels(df: DataFrame, rank_col: str) -> DataFrame:
        return extend(df, level=f"explode(sequence(0, length(bin({rank_col})) - 1))")

    rank_ranges = explode_levels(
        summarize(ranked, *keys, "value", low="min(rank)", high="max(rank)"), "high"
    )
    segment_ranges = extend(
        rank_ranges,
        low="shiftright(low - 1, level) + 1",
        high="shiftright(high, level)",
    )
    # Emit a boundary segment unless it merges with its sibling at the next level.
    boundary_expr = (
        "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)))"
    )
    segments = extend(
        segment_ranges.filter("low < high"), stretch=boundary_expr
    ).filter("stretch IS NOT NULL")
    segment_keys = [*keys, "level", "stretch"]
    segment_mins = summarize(segments, *segment_keys, value="min(value)")

    times = summarize(
        ranked.filter(f"time < {_MAX_LONG}"), *keys, "time", rank="max(rank)"
    )
    covering_segments = extend(
        explode_levels(times, "rank"), stretch="shiftright(rank, level)"
    )
    return summarize(
        covering_segments.join(segment_mins, segment_keys, "left"),
        *keys,
        "time",
        value="min(value)",
    )
