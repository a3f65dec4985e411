"""Event counts over tumbling and hopping windows.

Windows are epoch-aligned, with an inclusive start and an exclusive end. Their bounds are the
columns ``win_start`` and ``win_end``, in epoch milliseconds, so events with out-of-range device
timestamps are still assigned a window.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millrace.functions.sql import literal
from millrace.functions.times import format_time, millis, now_millis
from millrace.operators.projection import extend, project, summarize

WINDOW = ("win_start", "win_end")


def assign_windows(
    events: DataFrame, epoch_ms: str, size: timedelta, advance: timedelta | None = None
) -> DataFrame:
    """Assign each event its tumbling window or, with ``advance``, one row per hopping window."""
    size_ms = millis(size)
    hop_ms = millis(advance or size)
    if not 0 < hop_ms <= size_ms:
        raise ValueError(
            "windows must advance by more than nothing and at most their size"
        )
    last_start = f"try_subtract({epoch_ms}, pmod({epoch_ms}, {hop_ms}L))"
    if hop_ms == size_ms:
        return extend(
            events, win_start=last_start, win_end=f"try_add({last_start}, {size_ms}L)"
        )
    starts = ", ".join(
        f"try_subtract({last_start}, {lag}L)" for lag in range(0, size_ms, hop_ms)
    )
    exploded = extend(events, win_start=f"explode(array({starts}))")
    windowed = extend(exploded, win_end=f"try_add(win_start, {size_ms}L)")
    return (
        windowed if size_ms % hop_ms == 0 else windowed.filter(f"{epoch_ms} < win_end")
    )


def window_counts(
    events: DataFrame,
    epoch_ms: str,
    keys: Sequence[str],
    size: timedelta,
    advance: timedelta | None = None,
) -> DataFrame:
    """Count events per window and key as ``nof``, for batch or streaming input."""
    windowed = assign_windows(events, epoch_ms, size, advance)
    return summarize(windowed, *WINDOW, *keys, nof="count(*)")


def merge_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial counts by summing every column other than ``keys``."""
    count_cols = [column for column in counts.columns if column not in keys]
    return summarize(
        counts, *keys, **{column: f"sum({column})" for column in count_cols}
    )


def counts_as_map(
    df: DataFrame, keys: Sequence[str], label_col: str, count_col: str
) -> DataFrame:
    """Collect rows with one count per key and label into ``counts``, a sorted map per key."""
    entries = f"sort_array(collect_list(struct({label_col}, {count_col})))"
    return summarize(df, *keys, counts=f"map_from_entries({entries})")


def filter_recent_windows(
    windows: DataFrame, lookback: timedelta, zone: str, now: datetime | None = None
) -> DataFrame:
    """Keep windows starting strictly within the lookback period and add local-time bounds."""
    end_ms = now_millis(now)
    return extend(
        windows.filter(
            f"win_start > {end_ms} - {millis(lookback)} AND win_start < {end_ms}"
        ),
        start_text=format_time("win_start", zone=zone),
        end_text=format_time("win_end", zone=zone),
    )


def histogram(
    events: DataFrame,
    time_col: str,
    start: datetime,
    end: datetime,
    bucket: timedelta,
    name: str,
) -> DataFrame:
    """Count events per time bucket from ``start`` to ``end``, including empty buckets."""
    origin, width = millis(start), millis(bucket)
    in_range = events.filter(
        f"{time_col} >= {literal(start)} AND {time_col} < {literal(end)}"
    )
    bucketed = project(
        in_range, id=f"(unix_millis({time_col}) - {origin}) div {width}", n="1L"
    )
    n_buckets = -((origin - millis(end)) // width)
    zero_counts = extend(events.sparkSession.range(n_buckets, numPartitions=1), n="0L")
    counts = summarize(bucketed.unionByName(zero_counts), "id", n="sum(n)")
    return project(
        counts, bucket_start=f"timestamp_millis({origin} + id * {width})", **{name: "n"}
    )
