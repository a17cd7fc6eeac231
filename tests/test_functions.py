"""Edge case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from annalake.functions.conversions import (
    to_flag,
    to_number,
    to_real_date,
    two_decimals,
)
from annalake.functions.generalise import age_group, email_domain
from annalake.functions.ordering import nulls_last
from annalake.functions.times import (
    instant,
    minute_boundaries_between,
    parse_iso_timestamp,
    seconds_between,
    start_of_minute,
    timestamp_text,
    week_start,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dict key, passed as a literal, to its value."""

    def assert_outputs(column_fn, expected: dict):
        literals = [
            instant(value) if isinstance(value, datetime) else F.lit(value)
            for value in expected
        ]
        results = (
            spark.range(1)
            .select(F.array(*map(column_fn, literals)))
            .toArrow()[0][0]
            .as_py()
        )
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_email_domain_returns_second_token_unchanged(check):
    check(
        email_domain,
        {
            "a@Mail.example ": "Mail.example ",
            "plain": "",
            "": "",
            "a@b@c": "b",
            "a@": "",
            None: None,
        },
    )


def test_age_group_counts_calendar_years_and_rounds_down(check):
    expected = {
        date(1996, 12, 31): "[30-40]",
        date(1997, 1, 1): "[20-30]",
        date(2026, 12, 31): "[0-10]",
        date(2031, 5, 17): "[-10-0]",
        date(2037, 1, 1): "[-20--10]",
        None: None,
    }
    check(lambda birthday: age_group(birthday, 2026), expected)


def test_to_real_date_accepts_only_valid_yyyy_mm_dd_dates(check):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "2024",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00:00",
        "",
    ]
    check(to_real_date, {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)})


def test_to_number_accepts_only_finite_decimals(check):
    invalid = ["NaN", "Infinity", "1e999", "1,5", " 1", "1d", "0x10", ""]
    check(
        to_number, {"-1.5": -1.5, "7": 7.0, "5.1E-4": 0.00051, **dict.fromkeys(invalid)}
    )


def test_to_flag_accepts_only_lowercase_true_and_false(check):
    check(
        to_flag,
        {
            "true": True,
            "false": False,
            **dict.fromkeys(["TRUE", "yes", "0", " true", ""]),
        },
    )


def test_two_decimals_rounds_binary_floating_point_value(check):
    check(two_decimals, {1.005: 1.0, 0.125: 0.13, 23.333333: 23.33})


def test_parse_iso_timestamp_converts_to_utc(check):
    valid = {
        "2026-02-05T16:38:15.863935Z": datetime(2026, 2, 5, 16, 38, 15, 863935),
        "2026-02-05T00:30:00+02:00": datetime(2026, 2, 4, 22, 30),
        "2026-02-05T00:30:00,5-0130": datetime(2026, 2, 5, 2, 0, 0, 500000),
        "20260205T161000Z": datetime(2026, 2, 5, 16, 10),
        "20260205T1610+0130": datetime(2026, 2, 5, 14, 40),
        "20260205T161059,25": datetime(2026, 2, 5, 16, 10, 59, 250000),
        "2026-02-05T16:38Z": datetime(2026, 2, 5, 16, 38),
        "2026-02-05T16:38:15.123456789Z": datetime(2026, 2, 5, 16, 38, 15, 123456),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
    }
    invalid = [
        "2026-02-30T00:00:00Z",
        "2026-02-05T25:00:00Z",
        "2026-02-05",
        "2026-02-05T10:00:00 UTC",
        "now",
        "",
    ]
    invalid += [
        "20260230T161000Z",
        "20260205T16:10:00Z",
        "2026-02-05T161000Z",
        "20260205T16100Z",
        "20260205",
    ]
    check(parse_iso_timestamp, {**valid, **dict.fromkeys(invalid)})


def test_minute_difference_counts_boundaries_not_elapsed_time(check):
    start = instant(datetime(2026, 1, 1, 10, 0, 59))
    expected = {
        datetime(2026, 1, 1, 10, 1): 1,
        datetime(2026, 1, 1, 10, 0): 0,
        datetime(2026, 1, 1, 9, 59, 59): -1,
    }
    check(lambda end: minute_boundaries_between(start, end), expected)


def test_start_of_minute_floors_pre_epoch_timestamps(check):
    check(
        start_of_minute,
        {datetime(1969, 12, 31, 23, 59, 30): datetime(1969, 12, 31, 23, 59)},
    )


def test_seconds_between_preserves_microseconds_and_sign(check):
    start = instant(datetime(2026, 3, 8))
    check(
        lambda end: seconds_between(start, end),
        {datetime(2026, 3, 9, 0, 0, 0, 1): 86400.000001},
    )
    check(
        lambda end: seconds_between(start, end),
        {datetime(2026, 3, 7, 23, 59, 59, 500000): -0.5},
    )


def test_timestamp_text_always_has_six_fractional_digits(check):
    expected = {
        datetime(9999, 12, 31): "9999-12-31 00:00:00.000000",
        datetime(2026, 3, 8, 2, 30, 0, 120000): "2026-03-08 02:30:00.120000",
    }
    check(timestamp_text, expected)


def test_weeks_start_on_monday(check):
    check(
        week_start,
        {
            datetime(2026, 1, 4, 23, 59): date(2025, 12, 29),
            datetime(2026, 1, 5): date(2026, 1, 5),
        },
    )


def test_null_sorts_after_all_strings(check):
    null_sort_key = nulls_last(F.lit(None).cast("string"))
    check(lambda text: nulls_last(text) < null_sort_key, {"": True, "\U0010ffff": True})
