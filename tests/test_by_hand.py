"""Test reports on small synthetic inputs against hand-calculated values rather than reference SQL."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from foliomill.plans import advice, book, loading, market, portfolios
from tests.made_up import at, with_seq, write_tables

NEW_YEAR = date(2023, 1, 1)


def make_daily_prices(**prices_by_ticker):
    """Build price rows from per-ticker prices indexed by day offset from ``NEW_YEAR``."""
    return with_seq(
        (ticker, NEW_YEAR + timedelta(day), price)
        for ticker, prices in prices_by_ticker.items()
        for day, price in (
            prices.items() if isinstance(prices, dict) else enumerate(prices)
        )
    )


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


@pytest.fixture(scope="module")
def book_of_one(tmp_path_factory):
    """Client C holds 300 of UP (Hold) and 100 of DOWN (Sell), with two UP candidates in risk class 1."""
    return write_tables(
        tmp_path_factory.mktemp("book"),
        client_profiles=[(1, "C", None, 1)],
        holdings=with_seq(
            [
                ("C", "UP", 30, 10, 300.4),
                ("C", "DOWN", 5, 20, 100.5),
                (" c", "up", 1, 1, None),
            ]
        ),
        candidates=with_seq(
            ("C", ticker, "Up", 1, 1, 1, risk, None, flag)
            for ticker, risk, flag in [
                ("UP", 1, "Buy"),
                ("UP", 1, "Buy"),
                ("DOWN", 3, "Not"),
            ]
        ),
        forecasts=[
            (1, "UP", 10, 11, 15, 12, "Up", 1),
            (2, "DOWN", 20, 19, 18, 17, "Down", 3),
        ],
        market_quotes=with_seq((t, at("2024-01-29"), 1, 1) for t in ("UP", "DOWN")),
        requests=[
            (1, "C", None, 200, 1, at("2024-01-29 10:00:00")),
            (2, "C", None, 200, 1, at("2024-01-29 10:00:03")),
            (3, "C", None, 501, 3, at("2024-01-29 11:00:00")),
        ],
        prices=make_daily_prices(UP={day: 1 for day in range(0, 60, 2)}, DOWN=[1] * 60),
        forecast_prices=make_daily_prices(
            UP={day: 1 for day in range(20, 100)}, OTHER=[1] * 20
        ),
    )


def test_chart_windows_use_calendar_shared_by_all_tickers(spark, book_of_one):
    # DOWN has no forecast prices. UP has prices on the even days of windows 35-59 and 10-59.
    history_df = advice.price_history(spark, book_of_one)
    assert_rows(
        history_df.groupBy("horizon_months", "ticker").count(),
        (1, "UP", 12),
        (3, "UP", 25),
    )
    forecast_df = market.forecast_window(spark, book_of_one).where("ticker = 'UP'")
    assert_rows(
        forecast_df.groupBy("horizon_months").count(), (1, 11), (3, 71), (6, 80)
    )


def test_best_scenario_is_horizon_with_highest_forecast(spark, book_of_one):
    assert_rows(
        portfolios.scenario_grid(spark, book_of_one).drop("client_id"),
        (1, 1, 2, 400, 1500, False),
        (1, 3, 2, 400, 1900, True),
        (1, 6, 2, 400, 1600, False),
        *((3, months, 0, 400, 400, False) for months in (1, 3, 6)),
    )


def test_rebalancing_reinvests_sale_proceeds(spark, book_of_one):
    # Each buy is allocated (501 + 100) / 2 = 300.50, which gains 50% to 450.75 and rounds to 451.
    assert_rows(
        portfolios.rebalanced_aum(spark, book_of_one).drop("client_id"),
        (1, 100, 300, 330, 0, 630),
        (2, 100, 300, 330, 0, 630),
        (3, 100, 300, 902, 0, 1202),
    )


def test_net_order_flow_uses_only_latest_request(spark, book_of_one):
    assert sorted(portfolios.net_order_flow(spark, book_of_one).collect()) == [
        ("DOWN", 0, 1, 0, 100, Decimal(-100)),
        ("UP", 1, 0, 501, 0, Decimal(501)),
    ]


def test_subtotals_count_distinct_clients(spark, book_of_one):
    breakdown_df = book.aum_breakdown(spark, book_of_one)
    assert breakdown_df.count() == 14
    assert breakdown_df.where("totals_code = 7").collect() == [
        (7, None, None, None, 2, 1, 400)
    ]
    assert_rows(
        breakdown_df.where("totals_code = 0"),
        (0, 1, 1, "Up", 1, 1, 300),
        (0, 1, 3, "Down", 1, 1, 100),
    )


def test_audits_detect_injected_data_quality_issues(spark, book_of_one):
    assert_rows(
        loading.input_audit(spark, book_of_one).where("bad_rows > 0"),
        ("candidates", "repeated_key", 1, 3),
        *(
            ("holdings", issue, 1, 3)
            for issue in ("missing_value", "no_forecast", "no_quote", "unknown_client")
        ),
    )
    assert_rows(
        loading.near_miss_keys(spark, book_of_one),
        ("holdings", "client_id", " c", "C", 1),
        ("holdings", "ticker", "up", "UP", 1),
    )
    assert_rows(loading.double_submits(spark, book_of_one), (2, "C", 1, 3))


def test_value_at_risk_uses_second_worst_of_21_daily_returns(spark, tmp_path):
    prices = make_daily_prices(A=[100, 50, 40, 36, *[36] * 18])
    input_dir = write_tables(
        tmp_path, prices=prices, holdings=[(1, "C", "A", 1, 1, 1000)]
    )
    assert_rows(book.portfolio_value_at_risk(spark, input_dir), ("C", 1000, 200, 350))


def test_risk_metrics_in_two_ticker_market(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, prices=make_daily_prices(A=[100, 120, 96], B=[5, 5, 5])
    )
    annualized_vol = 0.2 * math.sqrt(2 * 252)
    assert_rows(
        market.ticker_risk_metrics(spark, input_dir),
        ("A", 2, annualized_vol, 0.2, 2),
        ("B", 2, 0, 0, 0),
    )


def test_trend_fit_and_backtest_extrapolate_monthly_doubling(spark, tmp_path):
    doubling = {day: 2 ** ((day - 24) / 30) for day in range(25)}
    input_dir = write_tables(
        tmp_path / "fit", prices=make_daily_prices(A=doubling, SHORT=[1] * 24)
    )
    assert_rows(
        market.fit_price_trends(spark, input_dir).drop("base_date"),
        ("A", 25, 1, 2, 8, 64, "Up"),
    )

    # The actual price halves after one month. The data ends too early to evaluate longer horizons.
    actuals = make_daily_prices(
        A={**doubling, 54: 0.5, 55: 9}, FLAT={**dict.fromkeys(range(25), 3), 60: None}
    )
    backtest_df = market.backtest_trend_advice(
        spark, write_tables(tmp_path / "test", prices=actuals)
    )
    assert backtest_df.select("decision_date").distinct().collect() == [
        (date(2023, 1, 25),)
    ]
    assert_rows(
        backtest_df.drop("decision_date"),
        (1, "Flat", 1, 0, 1, 1),
        (1, "Up", 1, 0, 2, 0.5),
    )
