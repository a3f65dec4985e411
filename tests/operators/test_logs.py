from datetime import datetime, timedelta

import pytest

from millrace.operators import logs
from tests.support import create_df, rows

DAY = datetime(2024, 10, 25)


@pytest.fixture(scope="module")
def log(spark):
    """Return a log with out-of-order timestamps in partition 0 and one early record in partition 1."""
    hours = {(0, 10): 0, (0, 12): 2, (0, 13): 1, (0, 17): 5, (0, 18): 3, (1, 4): 0}
    records = [
        ("t", *position, DAY + timedelta(hours=hour))
        for position, hour in hours.items()
    ]
    schema = "topic string, partition_no int, log_offset bigint, record_ts timestamp"
    return create_df(spark, schema, records)


@pytest.mark.parametrize(
    ("start", "end", "offsets"),
    [
        (DAY.replace(hour=2), DAY.replace(hour=4), [12, 13]),
        (DAY.replace(hour=2), DAY.replace(hour=9), [12, 13, 17, 18]),
        (DAY.replace(hour=9), None, []),
        (None, 12, [4, 10]),
        (None, DAY.replace(hour=4), [4, 10, 12, 13]),
        (13, DAY.replace(hour=4), [13]),
    ],
)
def test_slice_log_resolves_bounds_to_offsets(log, start, end, offsets):
    sliced_df = logs.slice_log(log, start, end)
    assert [offset for (offset,) in rows(sliced_df, "log_offset")] == offsets


def test_offsets_at_and_tail_do_not_count_offset_gaps(log):
    assert rows(logs.offsets_at(log, DAY.replace(hour=3))) == [
        ("t", 0, 10, 19, 5, 17),
        ("t", 1, 4, 5, 1, None),
    ]
    tail_df = logs.tail(logs.filter_log(log, ["t"], [0]), 3)
    assert rows(tail_df, "from_end", "log_offset") == [(1, 18), (2, 17), (3, 13)]
