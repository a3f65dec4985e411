from datetime import datetime, timedelta

from millrace.operators import replay
from tests.support import create_df, rows

MS = timedelta(milliseconds=1)
DAY = datetime(2024, 10, 25)


def test_rebase_gaps_accumulates_exactly_and_skips_invalid_gaps(spark):
    gaps = [
        "1",
        "4",
        "n/a",
        "5",
        "0",
        "0.001",
        "0.0001",
        None,
        "-1",
        "1.005",
        "9" * 400,
    ]
    series_df = create_df(spark, "no int, gap string", enumerate(gaps)).selectExpr(
        "*", "'a' AS name"
    )
    rebased_df = replay.rebase_gaps(series_df, ["name"], ["no"], "gap", DAY)
    elapsed_ms = [
        time and (time - DAY) // MS for _, time in rows(rebased_df, "no", "event_time")
    ]
    assert elapsed_ms == [1000, 5000, 10_000, 10_000, 10_001, 11_006, None]


def test_rebase_offsets_drops_skipped_rows_and_shifts_timestamps(spark):
    recording_df = create_df(spark, "time string", [("9.999",), ("10",), ("12.5",)])
    rebased_df = replay.rebase_offsets(recording_df, "time", DAY, timedelta(seconds=10))
    assert rows(rebased_df) == [("10", DAY), ("12.5", DAY + 2500 * MS)]


def test_rebase_absolute_skips_only_events_before_start(spark):
    events = [("a", DAY + ms * MS) for ms in (5, 1, 10)] + [
        ("a", None),
        ("b", DAY + 7 * MS),
    ]
    recording_df = create_df(spark, "name string, at timestamp", events)

    def get_wait_times(start):
        return rows(
            replay.rebase_absolute(recording_df, ["name"], "at", start),
            "name",
            "wait_ms",
        )

    assert get_wait_times(None) == [("a", 0), ("a", 4), ("a", 9), ("b", 0)]
    assert get_wait_times(DAY + 7 * MS) == [("a", 3), ("b", 0)]
