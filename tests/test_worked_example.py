"""Small example with hand-calculated results, an independent check on the jobs and their SQL."""

import logging
from datetime import date

import pytest

from foliomill.plans import advice, market, portfolios, steps
from tests.compare import assert_same_rows
from tests.made_up import at, with_seq, write_tables


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    profiles = [("C1", 1), ("C2", 2), ("C3", 3), ("C4", 1), ("C5", 1)]
    holdings = [
        ("C1", "AAA", 10, 100.05, 1000.5),
        ("C1", "BBB", 5, 40.3, 201.5),
        ("C1", "CCC", 2, 50, 100),
        ("C1", "DDD", 4, 25.1, 100.4),
        ("C1", "EEE", 1, 10, 10),
        ("C1", "ZZZ", 1, 7.4, 7.4),
        ("C2", "AAA", 1, 100, 100),
        ("C3", "BBB", 1, 40, 40),
        ("C5", "AAA", 2, 100, 200),
        ("C9", "AAA", 1, 100, 100),
    ]
    candidates = [
        ("C1", "AAA", "Up", 110, 120, 130, 1, "Positive", "Buy"),
        ("C1", "FFF", "Up", 34, 37, 40, 1, "Positive", "Buy"),
        ("C1", "GGG", "Up", 8, 9, 10, 1, "Neutral", "Buy"),
        ("C1", "CCC", "Down", 48, 46, 44, 1, "Positive", "Not"),
        ("C1", "BBB", "Up", 42, 44, 46, 2, "Negative", "Buy"),
        ("C2", "DDD", "Down", 24, 23, 22, 3, "Neutral", "Not"),
        ("C4", "FFF", "Up", 34, 37, 40, 1, "Positive", "Buy"),
        ("C5", "CCC", "Down", 48, 46, 44, 1, "Positive", "Not"),
    ]
    forecasts = [
        ("AAA", 100, 110, 120, 130, "Up", 1),
        ("BBB", 40, 42, 44, 46, "Up", 2),
        ("CCC", 50, 48, 46, 44, "Down", 1),
        ("DDD", 25, 24, 23, 22, "Down", 3),
        ("EEE", 10, 10, 10, 10, "Flat", 2),
        ("FFF", 30, 33, 36, 39, "Up", 1),
        ("GGG", 7, 8, 9, 10, "Up", 1),
    ]
    sentiment = [
        ("AAA", "Positive", 1),
        ("BBB", "Negative", 3),
        ("CCC", "Positive", 1),
        ("EEE", "Neutral", 2),
    ]
    closes = {"AAA": 101.125, "BBB": 41, "CCC": 51, "DDD": 26, "FFF": 31, "ZZZ": 8}
    yesterday = at("2024-01-29 16:00")
    quotes = [(ticker, yesterday, close, close - 1) for ticker, close in closes.items()]
    quotes += [
        ("EEE", at("2024-01-26 16:00"), 11, 10),
        ("AAA", at("2024-01-29 16:01"), 102, 101),
        ("GGG", at("2024-01-30 12:01"), 7, 7),
    ]
    requests = [
        (client, None, 1000, 1, at("2024-01-30 09:00")) for client, _ in profiles
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        client_profiles=with_seq((client, None, risk) for client, risk in profiles),
        holdings=with_seq(holdings),
        candidates=with_seq(candidates),
        forecasts=with_seq(forecasts),
        sentiment=with_seq(sentiment),
        market_quotes=with_seq(quotes),
        requests=with_seq(requests),
    )


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_advice_keeps_quoted_tickers_and_sells_on_negative_sentiment(spark, example):
    result_df = advice.recommendations(spark, example)
    columns = (
        "client_id",
        "origin",
        "ticker",
        "predicted_price",
        "sentiment",
        "recommendation",
    )
    assert collect_sorted_rows(result_df, *columns) == [
        ("C1", "candidate", "AAA", 110, "Positive", "Buy"),
        ("C1", "candidate", "CCC", 48, "Positive", "Not"),
        ("C1", "candidate", "FFF", 34, "Positive", "Buy"),
        ("C1", "holding", "AAA", 110, "Positive", "Hold"),
        ("C1", "holding", "BBB", 42, "Negative", "Sell"),
        ("C1", "holding", "CCC", 48, "Positive", "Hold"),
        ("C1", "holding", "DDD", 24, "Neutral", "Sell"),
        ("C1", "holding", "EEE", 10, "Neutral", None),
        ("C4", "candidate", "FFF", 34, "Positive", "Buy"),
        ("C5", "candidate", "CCC", 48, "Positive", "Not"),
        ("C5", "holding", "AAA", 110, "Positive", "Hold"),
    ]


def test_buys_are_valued_from_unrounded_units_and_do_not_require_a_quote(
    spark, example
):
    buys_df = portfolios.target_portfolio(spark, example).where("origin = 'buy'")
    assert collect_sorted_rows(
        buys_df, "client_id", "ticker", "units", "unit_price", "market_value"
    ) == [
        ("C1", "AAA", 3.33, 100, 367),
        ("C1", "FFF", 11.11, 30, 367),
        ("C1", "GGG", 47.62, 7, 381),
        ("C4", "FFF", 33.33, 30, 1100),
    ]


def test_aum_sums_lot_values_rounded_half_to_even(spark, example):
    totals = collect_sorted_rows(
        portfolios.current_aum(spark, example), "client_id", "aum"
    )
    assert totals == [("C1", 1419), ("C2", 100), ("C3", 40), ("C5", 200)]


def test_current_portfolio_labels_are_null_without_holdings(spark, example):
    caption = "Asset under Management (AUM) : $"
    assert collect_sorted_rows(portfolios.report_labels(spark, example), "*") == [
        (
            1,
            "C1(Current Pfolio)",
            f"{caption}1419.00",
            "C1(Target Pfolio)",
            f"{caption}2534.00",
        ),
        (4, None, None, "C4(Target Pfolio)", f"{caption}1100.00"),
        (
            5,
            "C5(Current Pfolio)",
            f"{caption}200.00",
            "C5(Target Pfolio)",
            f"{caption}200.00",
        ),
    ]


def test_unserved_requests_include_a_reason(spark, example):
    reasons = collect_sorted_rows(
        steps.unserved_requests(spark, example), "client_id", "reason"
    )
    assert reasons == [("C2", "no_match_for_risk"), ("C3", "no_candidates")]


def test_quote_board_shows_first_close_of_previous_day(spark, example):
    board_df = advice.quote_board(spark, example).where(
        "ticker IN ('AAA', 'DDD', 'EEE')"
    )
    assert set(collect_sorted_rows(board_df, "ticker", "color", "price_label")) == {
        ("AAA", "#33ff33", "$ 101.12"),
        ("DDD", "#ff0303", "$ 26.00"),
        ("EEE", "#33ff33", None),
    }


def test_as_of_time_determines_eligible_tickers_and_quote_date(spark, example):
    board_df = advice.quote_board(spark, example, as_of=at("2024-01-27 08:00"))
    assert collect_sorted_rows(board_df, "client_id", "ticker", "close_price") == [
        ("C1", "EEE", 11)
    ]


def test_single_client_advice_matches_filtered_batch_result(spark, example):
    single_client_df = advice.single_client_advice(spark, example, "C1")
    batch_df = (
        advice.recommendations(spark, example)
        .where("client_id = 'C1'")
        .drop("request_id")
    )
    assert_same_rows(
        single_client_df,
        batch_df.selectExpr("*", "1419d AS current_aum", "2534d AS target_aum"),
    )


def test_single_client_advice_accepts_custom_risk_amount_and_horizon(spark, example):
    advice_df = advice.single_client_advice(
        spark, example, "C1", 2, amount=400, horizon_months=6
    )
    candidates_df = advice_df.where("origin = 'candidate'")
    assert collect_sorted_rows(
        candidates_df, "ticker", "predicted_price", "target_aum"
    ) == [("BBB", 46, 1419 + 460)]


def test_single_client_advice_logs_reason_for_empty_result(spark, example, caplog):
    with caplog.at_level(logging.WARNING):
        assert advice.single_client_advice(spark, example, "c1").collect() == []
    assert "unknown_client" in caplog.text


@pytest.mark.parametrize("form", [{"amount": -1}, {"horizon_months": 2}])
def test_single_client_advice_rejects_invalid_arguments(spark, example, form):
    with pytest.raises(ValueError, match="must"):
        advice.single_client_advice(spark, example, "C1", **form)


def test_pre_split_prices_are_adjusted_to_current_share_basis(spark, tmp_path):
    closes = [120, 126, 60, 45, 15, 150]
    prices = with_seq(
        ("A", date(2023, 5, day), close) for day, close in enumerate(closes, 1)
    )
    adjusted_df = market.split_adjusted_prices(
        spark, write_tables(tmp_path, prices=prices)
    )
    rows = adjusted_df.orderBy("price_date").collect()
    assert [row.split_ratio for row in rows] == [None, None, 2, None, 3, 0.1]
    assert [row.adjusted_price for row in rows] == pytest.approx(
        [200, 210, 200, 150, 150, 150]
    )


def test_large_and_fractional_splits_are_adjusted_but_a_price_crash_is_only_flagged(
    spark, tmp_path
):
    closes_by_ticker = {
        "TWENTY": [2000, 2010, 100.5],
        "HALF": [151, 150, 100],
        "CRASH": [90, 100, 13.4],
    }
    prices = with_seq(
        (ticker, date(2023, 5, day), close)
        for ticker, closes in closes_by_ticker.items()
        for day, close in enumerate(closes, 1)
    )
    adjusted_df = market.split_adjusted_prices(
        spark, write_tables(tmp_path, prices=prices)
    )
    jumps_df = adjusted_df.where("day(price_date) = 3").select(
        "ticker", "split_ratio", "is_doubtful"
    )
    expected = [("CRASH", None, True), ("HALF", 1.5, False), ("TWENTY", 20, False)]
    assert sorted(jumps_df.collect()) == expected
    previous_day_df = adjusted_df.where("day(price_date) = 2").select(
        "ticker", "adjusted_price"
    )
    assert dict(previous_day_df.collect()) == {
        "CRASH": 100,
        "HALF": 100,
        "TWENTY": 100.5,
    }
