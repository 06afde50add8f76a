from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from faultlake.functions import times
from tests.builders import evaluate_expression

VALID_TIMESTAMPS = {
    "2025-01-01T23:30:00": datetime(2025, 1, 1, 23, 30),
    "2025-01-01 23:30:00.5": datetime(2025, 1, 1, 23, 30, 0, 500_000),
    "2025-01-01T23:30:00.000001Z": datetime(2025, 1, 1, 23, 30, 0, 1),
    "2025-01-01T23:30:00-05:00": datetime(2025, 1, 1, 23, 30),
    "2025-01-01T23:30:00+23:59": datetime(2025, 1, 1, 23, 30),
    "2024-02-29T00:00:00": datetime(2024, 2, 29),
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "9999-12-31T23:59:59.999999": datetime.max,
}
MALFORMED_TIMESTAMPS = [
    "",
    "2025-01-01",
    "2025-01-01T10:00",
    "2025-1-1T10:00:00",
    "2025-02-29T10:00:00",
    "2025-13-01T10:00:00",
    "0000-01-01T10:00:00",
    "2025-01-01T24:00:00",
    "2025-01-01T23:59:60",
    "2025-01-01t10:00:00",
    "2025-01-01  10:00:00",
    "2025-01-01T10:00:00.",
    "2025-01-01T10:00:00.1234567",
    "2025-01-01T10:00:00+0500",
    " 2025-01-01T10:00:00",
    "2025-01-01T10:00:00\n",
    "２０２５-01-01T10:00:00",
    None,
]


def test_parse_time_preserves_wall_clock_value(spark):
    assert evaluate_expression(spark, times.parse_time, VALID_TIMESTAMPS) == list(
        VALID_TIMESTAMPS.values()
    )
    assert all(evaluate_expression(spark, times.is_time, VALID_TIMESTAMPS))


def test_parse_time_returns_null_for_malformed_timestamps(spark):
    assert set(evaluate_expression(spark, times.parse_time, MALFORMED_TIMESTAMPS)) == {
        None
    }
    assert set(evaluate_expression(spark, times.is_time, MALFORMED_TIMESTAMPS)) == {
        False
    }


def test_parse_time_returns_timestamp_ntz_unchanged(spark):
    timestamps = list(VALID_TIMESTAMPS.values())
    assert (
        evaluate_expression(spark, times.parse_time, timestamps, "timestamp_ntz")
        == timestamps
    )


def test_format_time_always_uses_microsecond_precision(spark):
    timestamps = list(VALID_TIMESTAMPS.values())
    expected = [ts.isoformat(timespec="microseconds") for ts in timestamps]
    assert (
        evaluate_expression(spark, times.format_time, timestamps, "timestamp_ntz")
        == expected
    )


def test_arithmetic_ignores_daylight_saving(spark):
    before_dst = datetime(2025, 3, 9, 1, 30)

    def shift_and_diff(ts):
        shifted_ts = times.add_millis(ts, F.lit(2**31 - 1))
        return F.struct(
            shifted_ts,
            times.micros_between(ts, shifted_ts),
            times.micros_between(shifted_ts, ts),
        )

    (result,) = evaluate_expression(
        spark, shift_and_diff, [before_dst], "timestamp_ntz"
    )
    assert tuple(result) == (
        before_dst + timedelta(milliseconds=2**31 - 1),
        (2**31 - 1) * 1000,
        -(2**31 - 1) * 1000,
    )


@pytest.mark.parametrize(
    "edge", [datetime(2025, 3, 9, 2, 30), datetime(1970, 1, 1), datetime(1960, 5, 5)]
)
def test_time_bucket_index_increments_exactly_at_boundary(spark, edge):
    bucket_size = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        edge - microsecond,
        edge,
        edge + bucket_size - microsecond,
        edge + bucket_size,
    ]
    buckets = evaluate_expression(
        spark,
        lambda ts: times.time_bucket_index(ts, bucket_size),
        timestamps,
        "timestamp_ntz",
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2]


@pytest.mark.parametrize(
    "days, expected",
    [
        (times.recent_days(date(2025, 3, 9)), [False, True, True, False]),
        (times.DateRange(last=date(2025, 3, 2)), [True, True, False, False]),
        (times.ALL_DAYS, [True, True, True, False]),
        ([date(2025, 3, 1), date(2030, 1, 1)], [True, False, True, False]),
        ([], [False, False, False, False]),
    ],
)
def test_day_filters(spark, days, expected):
    candidates = [date(2025, 3, 1), date(2025, 3, 2), date(2030, 1, 1), None]
    assert (
        evaluate_expression(
            spark, lambda day: times.is_in_days(day, days), candidates, "date"
        )
        == expected
    )
