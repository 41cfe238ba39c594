"""Test distributed primitives against brute-force results and exercise large-data code paths."""

import itertools
import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from foliomill.distributed import ordered, vectors
from foliomill.distributed.components import connected_components
from foliomill.distributed.joins import skew_join
from foliomill.distributed.ranges import range_join
from foliomill.distributed.tiles import TILE_COLUMNS, tiled_join, replicate_to_tiles
from foliomill.distributed.together import run_concurrently
from foliomill.operators import co_holding, prices, similarity
from foliomill.plans import advice, book, loading, market, publishing
from foliomill.streaming import requests
from tests.compare import assert_matches_sql
from tests.statements import SQL_BY_JOB, job_name

MANY_SMALL_TASKS_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Lower size thresholds so that small inputs take the hot-key and large-data code paths."""
    settings(MANY_SMALL_TASKS_CONFIG)
    monkeypatch.setattr("foliomill.sources.inputs.MOST_REQUESTS_TO_BROADCAST", 0)
    monkeypatch.setattr(ordered, "LARGEST_WINDOW_GROUP", 9)
    monkeypatch.setattr(vectors, "LARGEST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(vectors, "_BLOCK", 16)
    monkeypatch.setattr(co_holding, "_CHUNK_SIZE", 2)
    monkeypatch.setattr(co_holding, "_MOST_HOLDERS_PER_TALLY", 12)
    monkeypatch.setattr(similarity, "_CHUNK_SIZE", 2)
    monkeypatch.setattr(similarity, "_LARGEST_WITH_PAIRED_KEYS", 5)
    monkeypatch.setattr(similarity, "_LARGEST_AS_ARRAY", 6)
    monkeypatch.setattr("foliomill.sources.inputs.MOST_TICKERS_IN_A_FILTER", 1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(spark, settings, how):
    settings(
        {
            **MANY_SMALL_TASKS_CONFIG,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    facts_df = spark.range(90_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(2500).groupBy(F.col("id").alias("key")).count()

    def run_aggregation(joined_df):
        result_df = joined_df.groupBy("key").agg(
            F.count("*"), *map(F.max, joined_df.columns[1:])
        )
        return (
            sorted(result_df.collect()),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    rows, plan = run_aggregation(skew_join(facts_df, lookup_df, "key", how))
    assert "skew=true" in plan
    assert rows == run_aggregation(facts_df.join(lookup_df, "key", how))[0]


@pytest.mark.parametrize(
    "job",
    [
        advice.client_list,
        advice.advised_tickers,
        advice.buy_advice_outcomes,
        advice.recommendations,
        advice.single_client_advice,
        book.ticker_exposure,
        book.portfolio_value_history,
        book.portfolio_value_at_risk,
        book.co_held_pairs,
        book.co_holding_groups,
        book.approx_similar_portfolios,
        loading.double_submits,
        market.quote_feed_health,
        market.quote_outliers,
        publishing.export_wide_prices,
        requests.stream_buy_fills,
    ],
    ids=job_name,
)
def test_splitting_large_groups_preserves_results(
    spark, folders, as_if_large, side_by_side, job
):
    def check(job):
        assert_matches_sql(job(spark, folders["odd"]), folders["odd"], SQL_BY_JOB[job])

    side_by_side(check)


def test_running_aggregates_and_medians_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    groups = {size: rng.choices(range(-9, 40), k=size) for size in (1, 2, 8, 61, 400)}
    rows = [
        (key, pos, value) for key in groups for pos, value in enumerate(groups[key])
    ]
    df = spark.createDataFrame(rows, "key int, place int, value int")
    aggregates = {
        "total": ordered.running_sum("value"),
        "peak": ordered.running_max("value"),
    }
    result_df = ordered.with_running_aggregates(df, ["key"], ["place"], aggregates)
    assert sorted(result_df.select("key", "place", "total", "peak").collect()) == [
        (key, pos, sum(groups[key][:pos]), max(groups[key][:pos], default=None))
        for key, pos, _ in rows
    ]
    medians = dict(ordered.median_per_key(df, ["key"], "value", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    members_df = spark.range(200).select(F.lit("all").alias("group"), "id")
    tiles_df = (
        replicate_to_tiles(members_df, ["group"], "id", 20)
        .groupBy(*TILE_COLUMNS)
        .agg(
            F.collect_list(F.when(F.col("on_left"), F.col("id"))),
            F.collect_list(F.when(F.col("on_right"), F.col("id"))),
        )
    )
    pair_counts = Counter()
    for row, column, left, right in tiles_df.collect():
        assert max(len(left), len(right)) <= 40
        pairs = (
            itertools.combinations(left, 2)
            if row == column
            else itertools.product(left, right)
        )
        pair_counts.update(map(frozenset, pairs))
    assert pair_counts == Counter(map(frozenset, itertools.combinations(range(200), 2)))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((999, n) for n in range(500, 560))]
    edges += [(700, 701), (701, 702), (702, 700), (701, 700), (800, 800)]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    ).collect()
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in [*range(501, 560), 999]
    ]
    assert sorted(actual) == sorted([*expected, (701, 700), (702, 700)])


def test_ema_stays_accurate_over_decades_of_prices(spark):
    closes = [100 + 90 * random.Random(day).random() for day in range(12_000)]
    series_df = spark.createDataFrame(
        list(enumerate(closes)), "day int, price double"
    ).select(
        F.lit("OLD").alias("ticker"),
        F.date_from_unix_date("day").alias("price_date"),
        "price",
    )
    actual = [
        row.ema_25
        for row in prices.compute_indicators(series_df).orderBy("price_date").collect()
    ]
    expected = itertools.accumulate(
        closes, lambda ema, price: price * 2 / 26 + ema * 24 / 26
    )
    assert actual == pytest.approx(list(expected), rel=1e-11)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("id div 590 AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs_df = tiled_join(left_df, right_df, "key", 64)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert pairs_df.distinct().count() == sum(partition_sizes) == 590**2 + 10**2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_funds_holding_every_ticker_produce_one_edge_per_ticker(spark):
    holdings_df = spark.range(6 * 3000).selectExpr(
        "'F' || id % 6 AS client_id", "'T' || id div 6 AS ticker"
    )
    assert co_holding.links(holdings_df).count() == 3000
    components_df = (
        co_holding.find_co_holding_components(holdings_df).drop("ticker").distinct()
    )
    assert components_df.collect() == [("T0", 3000, 6)]


def test_range_join_matches_points_to_containing_ranges(spark):
    boundaries = [-7, -7, 0, 1, 2, 3, 90, 91, 120]
    ranges = [
        *(("a", *bounds) for bounds in itertools.pairwise(boundaries)),
        ("b", 5, 9),
        ("b", None, 3),
    ]
    points = list(itertools.product("abc", range(-10, 125)))
    points_df = spark.createDataFrame(
        [*points, ("a", None), (None, 1)], "key string, at long"
    )
    ranges_df = spark.createDataFrame(ranges, "key string, low long, high long")
    assert sorted(range_join(points_df, ranges_df, "at", ["key"]).collect()) == [
        (key, point, low, high)
        for key, point in points
        for range_key, low, high in ranges[:-1]
        if key == range_key and low <= point < high
    ]
    assert range_join(points_df, ranges_df.limit(0), "at", ["key"]).isEmpty()


def test_large_vector_table_is_summed_without_broadcast(spark, settings):
    settings(MANY_SMALL_TASKS_CONFIG)
    length, num_tickers = 70, 10_000
    vector = F.expr(
        f"transform(sequence(0, {length - 1}), at -> double(id + at)) AS vector"
    )
    vectors_df = spark.range(num_tickers).select(F.col("id").alias("ticker"), vector)
    lots = [(lot % 7, lot % 50 * 230, lot) for lot in range(200)]
    lots_df = spark.createDataFrame(lots, "client long, ticker long, units long")
    blocks_df = vectors.join_and_sum_blocks(
        lots_df, vectors_df, "ticker", "client", length, sums=("units", "vector")
    )
    expected = Counter()
    for (client, ticker, units), pos in itertools.product(lots, range(length)):
        expected[client, pos] += units * (ticker + pos) * (ticker < num_tickers)
    assert dict(expected) == {
        (block.client, pos): value
        for block in blocks_df.collect()
        for pos, value in enumerate(block.sums, block.start)
        if value is not None
    }
    assert "Broadcast" not in blocks_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tickers, joins", [(40, 0), (400, 1)])
def test_large_input_is_replicated_to_few_blocks(
    spark, as_if_large, monkeypatch, tickers, joins
):
    monkeypatch.setattr(vectors, "_TILES_PER_CORE", 0)
    monkeypatch.setattr(vectors, "_ROWS_PER_TILE", 8000)
    length = 101
    vector = F.expr(
        f"transform(sequence(0, {length - 1}), at -> double(id + at)) AS vector"
    )
    vectors_df = spark.range(tickers).select(F.col("id").alias("ticker"), vector)
    lots = [(10 + lot % 99, lot % 40, lot) for lot in range(20_000)]
    lots += [(None, 1, 5), (None, 1, 5), (7, None, 5), (8, -1, 5), (9, 1, None)]
    lots_df = spark.createDataFrame(lots, "client long, ticker long, units long")
    blocks_df = vectors.join_and_sum_blocks(
        lots_df, vectors_df, "ticker", "client", length, sums=("units", "vector")
    )
    # Vectors are pre-joined to the shards that need them only when most vectors are unused.
    assert (
        blocks_df._jdf.queryExecution().executedPlan().toString().count("Join") == joins
    )
    expected, actual = Counter(), blocks_df.collect()
    for (client, ticker, units), pos in itertools.product(lots[:-3], range(length)):
        expected[client, pos] += units * (ticker + pos)
    assert dict(expected) == {
        (block.client, pos): value
        for block in actual
        for pos, value in enumerate(block.sums, block.start)
        if value is not None
    }
    assert Counter(block.client for block in actual) == dict.fromkeys(
        [*range(9, 109), None], 2
    )


@pytest.mark.parametrize("rows", [10**6, 10**8, 10**10])
def test_tile_size_stays_bounded_as_row_count_grows(rows):
    def estimate_sort_bytes(num_tickers, num_shards, width):
        return (
            64 * rows + (64 + 8 * width) * min(num_shards * num_tickers, rows)
        ) / num_shards

    baseline_shards = max(rows // vectors._ROWS_PER_TILE, 2)
    for num_tickers in (5000, rows // 80):
        num_shards, width = vectors._choose_tiling(
            vectors._JoinSizes(rows, num_tickers, 250, 1), cores=6
        )
        assert (
            width <= vectors._MAX_SUM_AGGREGATES
            and rows / num_shards <= vectors._ROWS_PER_TILE
        )
        assert estimate_sort_bytes(
            num_tickers, num_shards, width
        ) <= estimate_sort_bytes(num_tickers, baseline_shards, 32)
        assert (64 + 8 * width) / num_shards <= (64 + 8 * 32) / baseline_shards


@pytest.mark.parametrize(
    "repeats, tickers_repeated, shuffles", [(100, 400, 1), (300, 1, 2), (4000, 400, 2)]
)
def test_prices_shuffle_once_unless_heavily_duplicated(
    spark, repeats, tickers_repeated, shuffles
):
    def make_prices(start_seq, count, num_tickers):
        return spark.range(start_seq, start_seq + count).selectExpr(
            "id AS seq",
            f"'T' || id div 10 % {num_tickers} AS ticker",
            "date_from_unix_date(int(id % 10)) AS price_date",
            "id + 1D AS price",
        )

    prices_df = make_prices(0, 4000, 400).union(
        make_prices(4000, repeats, tickers_repeated)
    )
    returns_df, num_days = prices.build_return_vectors(prices_df)
    plan = returns_df._jdf.queryExecution().executedPlan().toString()
    assert (num_days, plan.count("Exchange hashpartitioning")) == (9, shuffles)


@pytest.mark.parametrize("few_repeats", [False, True])
def test_price_series_keeps_latest_valid_price_per_day(spark, few_repeats):
    day1, day2, day3 = (date(2023, 1, day) for day in (1, 2, 3))
    rows = [
        (2, "A", day1, 2.0),
        (1, "A", day1, 9.0),
        (3, "A", day1, None),
        (4, "A", day1, -1.0),
    ]
    rows += [
        (5, "A", day2, 3.0),
        (5, "A", day2, 3.0),
        (None, "A", day2, 8.0),
        (6, "A", None, 4.0),
    ]
    rows += [
        (None, "A", day3, 7.0),
        (7, None, day1, 5.0),
        (8, None, day1, 6.0),
        (9, "B", day1, 0.0),
    ]
    prices_df = spark.createDataFrame(
        rows, "seq long, ticker string, price_date date, price double"
    )
    expected = [
        ("A", day1, 2.0),
        ("A", day2, 3.0),
        ("A", day3, None),
        (None, day1, 6.0),
    ]
    assert Counter(
        prices.build_price_series(prices_df, few_repeats).collect()
    ) == Counter(expected)
    assert prices.build_price_series(prices_df.limit(0), few_repeats).isEmpty()
