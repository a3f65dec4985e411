import random

from millrace.operators.intervals import min_active_value
from tests.support import create_df, rows


def test_min_active_value_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    intervals = []
    for value in range(400):
        start = rng.randrange(-150, 150)
        end = None if value % 90 == 89 else start + rng.choice([0, 1, 2, 5, 40])
        intervals.append((max(0, rng.randrange(-20, 9)), start, end, value))

    def get_expected_min(key, time):
        active_values = (
            v
            for k, lower, upper, v in intervals
            if k == key and lower <= time and (upper is None or time < upper)
        )
        return min(active_values, default=None)

    boundaries = {
        (k, time)
        for k, lower, upper, _ in intervals
        if lower != upper
        for time in (lower, upper)
        if time is not None
    }
    intervals_df = create_df(
        spark, "key int, start bigint, end bigint, value int", intervals
    )
    assert rows(min_active_value(intervals_df, ["key"])) == [
        (*b, get_expected_min(*b)) for b in sorted(boundaries)
    ]
