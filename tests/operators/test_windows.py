from datetime import datetime, timedelta

import pytest

from millrace.operators import windows
from tests.support import create_df, rows

MS = timedelta(milliseconds=1)
DAY = datetime(2024, 10, 25)


@pytest.mark.parametrize(("size", "advance"), [(60, 60), (60, 30), (60, 25)])
def test_event_is_assigned_to_all_containing_windows(spark, size, advance):
    event_times = range(-70, 130, 5)
    events_df = create_df(spark, "ms bigint", [(ms,) for ms in event_times])
    window_starts = range(-10 * advance, 10 * advance, advance)
    assert rows(windows.assign_windows(events_df, "ms", size * MS, advance * MS)) == [
        (ms, start, start + size)
        for ms in event_times
        for start in window_starts
        if start <= ms < start + size
    ]


def test_extreme_timestamps_do_not_overflow(spark):
    events_df = create_df(spark, "ms bigint", [(-(2**63),), (2**63 - 1,)])
    counts_df = windows.window_counts(events_df, "ms", [], timedelta(hours=1))
    assert rows(counts_df, "nof") == [(1,), (1,)]


def test_histogram_includes_empty_buckets_and_excludes_end_time(spark):
    start = DAY + timedelta(seconds=10)
    events_df = create_df(
        spark, "at timestamp", [(start + ms * MS,) for ms in (-1, 0, 59, 120, 149, 150)]
    )
    counts_df = windows.histogram(
        events_df, "at", start, start + 150 * MS, 60 * MS, "n"
    )
    assert rows(counts_df) == [(start, 2), (start + 60 * MS, 0), (start + 120 * MS, 2)]
