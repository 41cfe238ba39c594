"""Tests for business rule, rounding, label and date/time column expressions."""

import math
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

from pyspark.sql import functions as F

from foliomill.functions import clock, labels, numbers, rules
from tests.made_up import at


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_hold_or_sell_for_every_trend_and_rank(spark):
    expected = {
        "Up": ["Hold", "Hold", "Sell", "Hold"],
        "Down": ["Hold", "Sell", "Sell", None],
        "down": [None, None, "Sell", None],
        None: [None, None, "Sell", None],
    }
    cases = [(trend, rank) for trend in expected for rank in (1, 2, 3, 4)]
    actual = evaluate(
        spark, rules.hold_or_sell(F.col("t"), F.col("r")), "t string, r int", cases
    )
    assert actual == [signal for signals in expected.values() for signal in signals]


def test_round_to_whole_rounds_half_to_even_and_avoids_negative_zero(spark):
    values = [(1000.5,), (201.5,), (-2.5,), (0.49999999999999994,), (-0.4,), (None,)]
    actual = evaluate(spark, numbers.round_to_whole("x"), "x double", values)
    assert actual == [1000, 202, -2, 0, 0, None]
    assert math.copysign(1, actual[4]) == 1


def test_round_to_hundredths_scales_before_rounding(spark):
    values = [n / 1000 for n in range(5, 20_000, 10)]
    actual = evaluate(
        spark,
        numbers.round_to_hundredths(F.col("x")),
        "x double",
        [(x,) for x in values],
    )
    assert actual == [round(value * 100) / 100 for value in values]


def test_equal_share_rounds_exact_quotient_to_cents(spark):
    amounts = [*range(0, 400, 3), 107, 2**53 + 1, 2**63 - 1]
    cases = [
        (amount, num_buys)
        for amount in amounts
        for num_buys in (0, 1, 3, 8, 40, 200, 10**12)
    ]
    actual = evaluate(
        spark, rules.equal_share(F.col("a"), F.col("n")), "a long, n long", cases
    )
    expected = [
        round(Fraction(amount, num_buys), 2) if num_buys else 0
        for amount, num_buys in cases
    ]
    assert list(map(Fraction, actual)) == expected


def test_dollar_labels_have_two_decimals_and_no_exponent(spark):
    values = [(12.5,), (-20.0,), (2.5e12,), (None,)]
    actual = evaluate(spark, labels.dollar_label("$ ", F.col("x")), "x double", values)
    assert actual == ["$ 12.50", "$ -20.00", "$ 2500000000000.00", None]


def test_days_and_intervals_are_in_utc(spark):
    timestamps = [(at("2024-01-29 23:59:59.999999"),), (at("1969-12-31 23:59:59.5"),)]
    days = evaluate(spark, clock.utc_day("ts"), "ts timestamp", timestamps)
    assert days == [date(2024, 1, 29), date(1969, 12, 31)]
    start_expr = F.unix_seconds(clock.interval_start("ts", timedelta(minutes=30)))
    interval_starts = evaluate(spark, start_expr, "ts timestamp", timestamps)
    assert interval_starts == [at("2024-01-29 23:30").timestamp(), -1800]


def test_yesterday_is_a_utc_calendar_day():
    tokyo_time = datetime(2024, 1, 30, 8, tzinfo=timezone(timedelta(hours=9)))
    assert clock.yesterday_and_today(tokyo_time) == (
        date(2024, 1, 28),
        date(2024, 1, 29),
    )
    assert clock.yesterday_and_today(datetime(2024, 3, 1)) == (
        date(2024, 2, 29),
        date(2024, 3, 1),
    )
