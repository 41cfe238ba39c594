"""Check the main jobs' physical plans for column pruning, filter pushdown and costly operators."""

import re

import pytest

from foliomill.operators import quotes
from foliomill.plans import advice, book, market, portfolios
from foliomill.plans.advice_run import AdviceRun
from foliomill.sources.inputs import read_inputs


@pytest.fixture
def plan_of(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(plan, table):
    scans = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    assert scans
    return scans


def test_advice_run_avoids_python_udfs_broadcasts_and_single_partitions(
    spark, folders, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    run = AdviceRun(read_inputs(spark, folders["odd"]))
    for df in (
        run.current_aum,
        run.triaged,
        run.quote_board,
        run.target_portfolio,
        run.totals,
    ):
        assert not re.search(
            "Python|Broadcast|Cartesian|SinglePartition|Window", plan_of(df)
        )


def test_advice_prunes_quote_columns_and_pushes_down_timestamp_filter(
    spark, folders, monkeypatch, plan_of
):
    monkeypatch.setattr("foliomill.plans.advice_run.materialize", lambda df: df)
    plan = plan_of(AdviceRun(read_inputs(spark, folders["odd"])).recommendations)
    for scan in find_table_scans(plan, "market_quotes"):
        assert "LessThanOrEqual(ts," in scan
        assert scan.endswith("struct<ticker:string,ts:timestamp>")


def test_lookup_filters_are_pushed_down_to_file_scans(spark, folders, plan_of):
    client_plan = plan_of(advice.single_client_advice(spark, folders["odd"]))
    for scan in find_table_scans(client_plan, "holdings") + find_table_scans(
        client_plan, "candidates"
    ):
        assert "EqualTo(client_id,CL000000008)" in scan
    ticker_plan = plan_of(market.ticker_series(spark, folders["odd"], "T3"))
    assert "EqualTo(ticker,T3)" in find_table_scans(ticker_plan, "prices")[0]
    range_plan = plan_of(market.quote_range(spark, folders["odd"]))
    (scan,) = find_table_scans(range_plan, "market_quotes")
    assert "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan


@pytest.mark.parametrize(
    "job", [advice.top_buy_candidates, book.portfolio_concentration]
)
def test_top_n_limit_is_applied_before_shuffle(spark, folders, plan_of, job):
    assert re.search("WindowGroupLimit.*Partial", plan_of(job(spark, folders["odd"])))


def test_co_held_pairs_are_aggregated_before_shuffle(spark, folders, plan_of):
    plan = plan_of(book.co_held_pairs(spark, folders["odd"]))
    plan_above_explode, _ = plan.split("explode(partners")
    explode_stage = plan_above_explode.rpartition("Exchange")[2]
    assert re.search(r"Filter .*>= 5.*HashAggregate", explode_stage, re.DOTALL)


def test_join_key_filter_is_pushed_down_to_both_sides(spark, folders, plan_of):
    positions_df = AdviceRun(read_inputs(spark, folders["odd"])).current_portfolio
    plan = plan_of(positions_df.where("client_id = 'C1'"))
    for scan in find_table_scans(plan, "holdings") + find_table_scans(
        plan, "client_profiles"
    ):
        assert "EqualTo(client_id,C1)" in scan


def test_triage_uses_single_join(spark, folders, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(AdviceRun(read_inputs(spark, folders["odd"])).triaged)
    assert (plan.count("Join"), plan.count("Exchange")) == (1, 4)


def test_single_client_ticker_filter_is_pushed_down(spark, folders, plan_of):
    inputs = read_inputs(spark, folders["odd"]).of_client("CL000000008")
    for name in ("market_quotes", "forecasts", "sentiment"):
        assert "In(ticker" in find_table_scans(plan_of(inputs.table(name)), name)[0]


@pytest.mark.parametrize(
    "reduce", [quotes.latest_prices, quotes.first_closes, quotes.daily_bars]
)
def test_quote_aggregations_avoid_sorting(spark, folders, plan_of, reduce):
    assert "Sort" not in plan_of(
        reduce(read_inputs(spark, folders["odd"]).market_quotes)
    )


def test_aum_breakdown_join_reuses_client_id_partitioning(
    spark, folders, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(book.aum_breakdown(spark, folders["odd"]))
    assert len(re.findall(r"hashpartitioning\(client_id#\d+, \d+\)", plan)) == 2
    assert not re.search(r"hashpartitioning\(client_id#\d+, spare_join_key", plan)


def test_allocation_does_not_force_broadcast_of_returns(
    spark, folders, settings, plan_of
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in plan_of(
        portfolios.min_variance_allocation(spark, folders["odd"])
    )
