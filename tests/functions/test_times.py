import time
from datetime import date, datetime

from millrace.functions import times
from millrace.functions.registry import register_functions
from tests.support import evaluate_expression


def test_from_epoch_returns_null_when_out_of_range(spark):
    epoch_millis = [-1, 253_402_300_799_999, 253_402_300_800_000, -(2**63), None]
    assert evaluate_expression(
        spark, times.from_epoch("v", "millis"), "bigint", epoch_millis
    ) == [
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
        datetime(9999, 12, 31, 23, 59, 59, 999_000),
        *[None] * 3,
    ]
    dates = evaluate_expression(
        spark, times.from_epoch("v", "days"), "int", [-1, 2**31 - 1]
    )
    assert dates == [date(1969, 12, 31), None]


def test_parse_timestamp_returns_null_for_invalid_datetimes(spark):
    invalid = ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "0000-01-01 00:00:00"]
    inputs = ["2024-02-29 23:59:59", *invalid]
    parsed = evaluate_expression(spark, times.parse_timestamp("v"), "string", inputs)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), None, None, None]


def test_parse_instant_requires_utc_offset(spark):
    inputs = [
        "2024-10-28T12:00:06.525Z",
        "2024-10-28T14:00:00+02:00",
        "2024-10-28T12:00:00",
        "2024",
    ]
    assert evaluate_expression(spark, times.parse_instant("v"), "string", inputs) == [
        datetime(2024, 10, 28, 12, 0, 6, 525_000),
        datetime(2024, 10, 28, 12),
        None,
        None,
    ]


def test_format_time_repeats_local_hour_when_dst_ends(spark):
    epoch_millis = [times.millis(datetime(2024, 10, 27, hour, 30)) for hour in (0, 1)]
    formatted = evaluate_expression(
        spark, times.format_time("v", zone="CET"), "bigint", epoch_millis
    )
    assert formatted == ["2024-10-27 02:30:00"] * 2
    register_functions(spark, "format_time")
    assert (
        evaluate_expression(
            spark, "format_time(v, 'HH:mm', 'CET')", "bigint", epoch_millis
        )
        == ["02:30"] * 2
    )


def test_now_millis_defaults_to_current_time(spark):
    [now_ms] = evaluate_expression(spark, times.now_millis(), "int", [0])
    assert abs(now_ms / 1000 - time.time()) < 60
