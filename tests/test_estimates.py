"""Check approximations, searches and optimisations against brute-force results and error bounds."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from foliomill.functions.linear_algebra import solve_min_norm_weights
from foliomill.operators import allocation, correlation, exposure
from foliomill.plans import book, book_sql, market, portfolios
from foliomill.plans.advice_run import AdviceRun
from foliomill.plans.advice_sql import REQUESTED_BUYS
from foliomill.plans.common_sql import FIRST_PROFILES, RETURNS, VALID_QUOTES
from foliomill.plans.portfolios_sql import CURRENT_AUM
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs
from tests.compare import assert_matches_sql, run_query
from tests.made_up import at, with_seq, write_tables

parametrize_datasets = pytest.mark.parametrize("tables", ["odd", "sample"])


def assert_rank_within(estimate, values, quantile, tolerance):
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    assert (
        min(abs(rank - quantile * len(values)) for rank in ranks)
        <= tolerance * len(values) + 1
    )


def query_lists_by_key(input_dir, sql):
    return dict(zip(*run_query(input_dir, sql).to_pydict().values()))


def build_returns_matrix(input_dir):
    """Return a date-by-ticker matrix of daily returns for tickers with at least 50 returns."""
    returns = run_query(
        input_dir, f"SELECT * FROM {RETURNS} WHERE daily_return IS NOT NULL"
    ).to_pandas()
    matrix = returns.pivot(index="price_date", columns="ticker", values="daily_return")
    return matrix.loc[:, matrix.count() >= 50].fillna(0)


def make_prices_from_returns(returns):
    """Build price rows for tickers T0, T1, ... from a ticker-by-day matrix of daily returns."""
    paths = 100 * np.cumprod(1 + returns, axis=1)
    return with_seq(
        (f"T{ticker}", date(2023, 1, 1) + timedelta(day), price)
        for (ticker, day), price in np.ndenumerate(paths)
    )


@parametrize_datasets
def test_price_bands_are_quoted_prices_within_rank_tolerance(folders, finished, tables):
    sql = f"SELECT ticker, list(close_price) FROM {VALID_QUOTES} GROUP BY ticker"
    closes = query_lists_by_key(folders[tables], sql)
    bands = finished(market.approx_price_bands, tables)[0].collect()
    assert {row.ticker: row.quote_count for row in bands} == {
        t: len(c) for t, c in closes.items()
    }
    for row in bands:
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_rank_within(estimate, closes[row.ticker], quantile, 0.01)


@parametrize_datasets
def test_aum_percentiles_are_client_totals_within_rank_tolerance(
    folders, finished, tables
):
    totals = query_lists_by_key(
        folders[tables],
        f"SELECT risk_profile, list(aum) FROM ({CURRENT_AUM}) JOIN {FIRST_PROFILES} "
        "USING (client_id) GROUP BY risk_profile",
    )
    rows = finished(book.approx_aum_percentiles, tables)[0].collect()
    assert {row[:2] for row in rows} == set(
        itertools.product(totals, [25, 50, 75, 90, 99])
    )
    for row in rows:
        assert row.client_count == len(totals[row.risk_profile])
        assert_rank_within(row.aum, totals[row.risk_profile], row.pct / 100, 0.005)


@parametrize_datasets
def test_approx_reach_is_close_to_exact_distinct_counts(folders, finished, tables):
    expected = run_query(
        folders[tables],
        """SELECT ticker, count(DISTINCT client_id) FILTER (is_held) AS holders,
                  count(DISTINCT client_id) FILTER (NOT is_held) AS offered,
                  count(DISTINCT client_id) AS reach
           FROM (SELECT client_id, ticker, true AS is_held FROM holdings
                 UNION SELECT client_id, ticker, false FROM candidates)
           WHERE client_id || ticker IS NOT NULL GROUP BY ticker""",
    ).to_pylist()
    actual = {
        row.ticker: row
        for row in finished(book.approx_ticker_reach, tables)[0].collect()
    }
    assert len(actual) == len(expected)
    for row, column in itertools.product(expected, ["holders", "offered", "reach"]):
        assert actual[row["ticker"]][column] == pytest.approx(row[column], rel=0.05)


def test_saved_sketches_merge_across_runs(spark, tmp_path):
    sketches = []
    for run, clients in enumerate([range(20_000), range(10_000, 30_000)]):
        holdings = with_seq((f"C{n}", "A", 1, 1, 1) for n in clients)
        output_dir = str(tmp_path / f"out{run}")
        input_dir = write_tables(tmp_path / f"in{run}", holdings=holdings)
        book.approx_ticker_reach(spark, input_dir, output_dir)
        sketches.append(Outputs(spark, output_dir).table("reach_sketches").read())
    assert len(sketches[0].first().sketch) < 5000
    merged = exposure.estimate_ticker_reach(sketches[0].union(sketches[1])).first()
    assert (merged.holders, merged.offered) == (pytest.approx(30_000, rel=0.05), 0)


def test_finds_all_similar_portfolios_across_sizes(spark, tmp_path):
    rng, lots = random.Random(3), []
    for group, size in enumerate([5, 6, 9, 10, 14, 25, 38, 41, 45, 52, 90]):
        base_tickers = rng.sample(range(120), size)
        for member in range(12):
            shared = rng.sample(base_tickers, size - rng.randint(0, size // 6))
            extra = rng.sample(range(120), rng.randint(0, 1 + size // 8))
            lots += [(f"C{group}-{member}", f"T{n}", 1, 1, 1) for n in shared + extra]
    input_dir = write_tables(tmp_path, holdings=with_seq(lots))
    actual_df = book.approx_similar_portfolios(spark, input_dir)
    assert_matches_sql(actual_df, input_dir, book_sql.SIMILAR_PORTFOLIOS)


def assert_correlated_pairs_found(spark, input_dir):
    matrix = build_returns_matrix(input_dir).corr()
    expected = {
        (a, b): value
        for (a, b), value in matrix.stack().items()
        if a < b and value >= 0.8
    }
    rows = market.approx_correlated_tickers(spark, input_dir).collect()
    actual = {(row.ticker_a, row.ticker_b): row.correlation for row in rows}
    assert len(rows) == len(actual) >= 0.97 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, rel=1e-10)


def test_finds_correlated_tickers_in_sample_data(spark, folders):
    assert_correlated_pairs_found(spark, folders["sample"])


def test_finds_correlated_tickers_in_oversized_buckets(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(correlation, "_BUCKET_SIZE", 8)
    noise = np.random.default_rng(4).normal(0, 0.01, (92, 80))
    correlated = noise[0] + 0.5 * noise[1:41]
    anticorrelated = -noise[:1]
    constant = 0 * noise[:2]
    returns = np.vstack(
        [correlated, correlated[:2], anticorrelated, constant, noise[41:]]
    )
    assert_correlated_pairs_found(
        spark, write_tables(tmp_path, prices=make_prices_from_returns(returns))
    )


def assert_minimum_variance(weights, covariance):
    """Assert that the weights are feasible and their variance is within 1% of the minimum.

    Variance is convex, so the tangent plane at these weights gives a lower bound on the optimum.
    """
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    variance = weights @ covariance @ weights
    lower_bound = max(2 * (covariance @ weights).min() - variance, 0)
    assert variance <= 1.01 * lower_bound + 1e-9


def assert_allocations_are_optimal(allocations_df, input_dir):
    matrix = build_returns_matrix(input_dir)
    actual = allocations_df.toPandas()
    buys_sql = f"({REQUESTED_BUYS}) JOIN requests USING (request_id)"
    buys = run_query(
        input_dir, f"SELECT DISTINCT request_id, ticker, amount FROM {buys_sql}"
    ).to_pandas()
    expected = buys[buys.ticker.isin(matrix.columns)]
    joined = actual.merge(expected, on=["request_id", "ticker"])
    assert len(actual) == len(expected) == len(joined) > 0
    assert (joined.allocated == joined.amount * joined.weight).all()
    for _, request in joined.groupby("request_id"):
        assert_minimum_variance(
            request.weight.to_numpy(), matrix[request.ticker].cov().to_numpy()
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=9),
        elements=st.integers(-5, 5),
    )
)
def test_min_norm_weights_are_optimal_for_any_points(points):
    assert_minimum_variance(solve_min_norm_weights(points), points @ points.T)


@parametrize_datasets
def test_allocations_have_minimum_variance(folders, finished, tables):
    allocations_df, _ = finished(portfolios.min_variance_allocation, tables)
    assert_allocations_are_optimal(allocations_df, folders[tables])


@pytest.mark.parametrize(
    ("buys", "working_set"), [(30, 8), (400, allocation.WORKING_SET_SIZE)]
)
def test_allocation_is_optimal_when_buys_exceed_working_set(
    spark, tmp_path, buys, working_set
):
    noise = np.random.default_rng(5).normal(0, 0.01, (buys + 1, 70))
    candidate_keys = [("long", n) for n in range(buys)] + [("short", 0), ("short", 1)]
    input_dir = write_tables(
        tmp_path,
        prices=make_prices_from_returns(
            noise[1:] + noise[0] * np.linspace(-3, 1, buys)[:, None]
        ),
        client_profiles=[(1, "long", None, 1), (2, "short", None, 1)],
        candidates=with_seq(
            (c, f"T{n}", "Up", 1, 1, 1, 1, None, "Buy") for c, n in candidate_keys
        ),
        requests=with_seq(
            (client, 1, 900, 1, at("2024-01-30")) for client in ("long", "short")
        ),
    )
    inputs = read_inputs(spark, input_dir)
    allocations_df = allocation.compute_min_variance_allocation(
        AdviceRun(inputs).served, inputs.candidates, inputs.prices, working_set
    )
    assert_allocations_are_optimal(allocations_df, input_dir)
