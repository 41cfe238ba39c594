"""Test that results computed in different ways are consistent, even on edge-case data."""

import pytest
from pyspark.sql import functions as F

from foliomill.operators import portfolio
from foliomill.plans.advice_run import AdviceRun
from foliomill.sources import feeds
from foliomill.sources.inputs import Inputs, read_inputs
from tests.compare import assert_same_rows
from tests.made_up import make_edge_case_tables


@pytest.fixture(scope="module")
def run(spark, folders):
    return AdviceRun(read_inputs(spark, folders["odd"]))


def run_with_requests(run, requests_df):
    return AdviceRun(run.inputs.with_tables(requests=requests_df))


def sum_market_value(alias):
    return F.coalesce(F.sum("market_value"), F.lit(0)).alias(alias)


def test_current_aum_equals_sum_of_positions(run):
    per_ticker_df = portfolio.compute_value_by_ticker(
        run.inputs.client_profiles, run.inputs.holdings
    )
    for df in (run.current_portfolio, per_ticker_df):
        sums_df = df.groupBy("client_id").agg(sum_market_value("aum"))
        assert_same_rows(sums_df, run.current_aum.drop("positions"))


def test_target_aum_equals_sum_of_positions(run):
    sums_df = run.target_portfolio.groupBy("request_id").agg(
        sum_market_value("target_aum")
    )
    assert_same_rows(
        *(df[sums_df.columns].where("target_aum != 0") for df in (sums_df, run.totals))
    )


def test_zero_investment_leaves_aum_unchanged(run):
    totals = run_with_requests(
        run, run.inputs.requests.withColumn("amount", F.lit(0))
    ).target_aum.collect()
    assert totals and all(row.target_aum == row.current_aum for row in totals)


def test_horizon_affects_only_predicted_price_in_recommendations(run):
    short_run, long_run = (
        run_with_requests(
            run, run.inputs.requests.withColumn("horizon_months", F.lit(months))
        )
        for months in (1, 6)
    )
    assert_same_rows(
        *(r.recommendations.drop("predicted_price") for r in (short_run, long_run))
    )


def test_requests_are_processed_independently(run):
    predicate = "request_id % 3 = 0"
    subset_run = AdviceRun(run.inputs.of_requests(run.inputs.requests.where(predicate)))
    assert_same_rows(subset_run.recommendations, run.recommendations.where(predicate))
    assert_same_rows(subset_run.target_aum, run.target_aum.where(predicate))


def test_results_are_independent_of_input_partitioning(run):
    repartitioned_run = AdviceRun(
        Inputs(lambda name: run.inputs.table(name).repartition(5))
    )
    assert_same_rows(repartitioned_run.quote_board, run.quote_board)
    assert_same_rows(repartitioned_run.target_portfolio, run.target_portfolio)


def test_every_data_line_is_either_accepted_or_rejected(run):
    checked_df = feeds.check_lines(run.inputs.csv_lines, feeds.CANDIDATES)
    result_dfs = feeds.parse_accepted_rows(
        checked_df, feeds.CANDIDATES
    ), feeds.rejected_lines(checked_df)
    actual = [row[:2] for df in result_dfs for row in df.collect()]
    lines = [
        line
        for line in make_edge_case_tables()["csv_lines"]
        if line[0].startswith("candidates/")
    ]
    header_line_no = min(line_no for _, line_no, _ in lines)
    assert sorted(actual) == sorted(
        line[:2] for line in lines if line[2] and line[1] > header_line_no
    )
