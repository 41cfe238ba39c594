"""Evaluate models against simple baselines on held-out data and check for data leakage."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foliomill.distributed.together import run_concurrently
from foliomill.models import classifiers, price_paths, segments
from foliomill.models.store import load_model
from foliomill.plans import learning
from foliomill.plans.common_sql import (
    FIRST_FORECASTS,
    FIRST_PROFILES,
    RETURNS,
    SERIES,
    is_valid_price,
)
from foliomill.sources.inputs import read_inputs
from foliomill.sources.schemas import SCHEMAS
from foliomill.sources.tables import Outputs
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    run_query,
)
from tests.made_up import with_seq, make_edge_case_tables, write_tables

parametrize_datasets = pytest.mark.parametrize("tables", ["odd", "sample"])

_PAIRS = """(
    SELECT client_id, ticker,
           count(*) OVER client >= 5 AND last_seq = max(last_seq) OVER client AS hidden
    FROM (SELECT client_id, ticker, max(seq) AS last_seq FROM holdings
          WHERE client_id || ticker IS NOT NULL GROUP BY ALL)
    WINDOW client AS (PARTITION BY client_id))"""


def train_test_split_sql(label_col, seq_col):
    return (
        f"if({label_col} IS NULL, 'unlabelled', if({seq_col} % 5 = 0, 'test', 'train'))"
    )


def query_single_row(input_dir, result_df, sql):
    """Run a single-row query over the input tables, with ``result_df`` registered as ``result``."""
    with connect_duckdb(input_dir) as connection:
        return connection.register("result", result_df.toArrow()).sql(sql).fetchall()[0]


def read_report(spark, output_dir, model_name):
    return Outputs(spark, output_dir).table(f"{model_name}_report").read().first()


@parametrize_datasets
def test_buy_flag_model_is_comparable_to_majority_class_baseline(
    spark, folders, finished, tables
):
    input_dir = folders[tables]
    scored_df, output_dir = finished(learning.learn_buy_flag, tables)
    assert_matches_sql(
        scored_df.select("seq", "known_flag", "data_split"),
        input_dir,
        "SELECT seq, CASE WHEN buy_flag IN ('Buy', 'Not') THEN buy_flag END AS known_flag, "
        f"{train_test_split_sql('known_flag', 'seq')} AS data_split FROM candidates",
    )
    consistent_df = scored_df.where(
        "(buy_probability > 0.5) = (predicted_flag = 'Buy')"
    )
    assert (
        consistent_df.where("buy_probability BETWEEN 0 AND 1").count()
        == scored_df.count()
    )
    row_count, errors, baseline_errors = query_single_row(
        input_dir,
        scored_df,
        """SELECT count(*), count_if(predicted_flag <> known_flag),
                  count_if(if(votes > 0, 'Buy', 'Not') <> known_flag)
           FROM (SELECT *, sum(if(known_flag = 'Buy', 1, -1)) FILTER (data_split = 'train')
                           OVER (PARTITION BY trend_180, sentiment) AS votes
                 FROM result JOIN candidates USING (seq)) WHERE data_split = 'test'""",
    )
    assert errors <= baseline_errors + 0.02 * row_count + 3
    assert read_report(spark, output_dir, "buy_flag")[:2] == (row_count, errors)

    saved_model = load_model(Outputs(spark, output_dir), "buy_flag_model")
    examples_df = classifiers.build_buy_flag_examples(
        read_inputs(spark, input_dir).candidates
    )
    assert_same_rows(classifiers.score_buy_flags(saved_model, examples_df), scored_df)


@parametrize_datasets
def test_volatility_model_is_comparable_to_nearest_median_baseline(
    spark, folders, finished, tables
):
    input_dir = folders[tables]
    scored_df, _ = finished(learning.learn_volatility_class, tables)
    assert_matches_sql(
        scored_df.where("predicted_class IN (1, 2, 3)").drop("predicted_class"),
        input_dir,
        f"""SELECT ticker, return_sd, CASE WHEN risk_class IN (1, 2, 3) THEN risk_class END
                   AS known_class, {train_test_split_sql("known_class", "seq")} AS data_split
            FROM (SELECT ticker, stddev_samp(daily_return) AS return_sd FROM {RETURNS}
                  GROUP BY ticker HAVING count(daily_return) >= 25)
            LEFT JOIN {FIRST_FORECASTS} USING (ticker)""",
    )
    row_count, errors, baseline_errors = query_single_row(
        input_dir,
        scored_df,
        """WITH medians AS (SELECT known_class AS code, median(return_sd) AS middle FROM result
                            WHERE data_split = 'train' GROUP BY ALL)
           SELECT count(*), count_if(predicted_class <> known_class), count_if(known_class <> (
             SELECT code FROM medians ORDER BY abs(middle - return_sd), code LIMIT 1))
           FROM result WHERE data_split = 'test'""",
    )
    assert errors <= baseline_errors + 0.05 * row_count + 3


@parametrize_datasets
def test_risk_profile_model_is_comparable_to_most_held_class(
    spark, folders, finished, tables
):
    input_dir = folders[tables]
    scored_df, _ = finished(learning.learn_risk_profile, tables)
    baseline_sql = f"""(
        SELECT client_id, first(risk_class ORDER BY lots DESC, risk_class) AS code
        FROM (SELECT client_id, risk_class, count(*) AS lots
              FROM holdings JOIN {FIRST_FORECASTS} USING (ticker)
              WHERE risk_class IN (1, 2, 3) GROUP BY ALL) GROUP BY client_id)"""
    assert_matches_sql(
        scored_df.where("predicted_profile IN (1, 2, 3)").drop("predicted_profile"),
        input_dir,
        f"""SELECT client_id, CASE WHEN risk_profile IN (1, 2, 3) THEN risk_profile END
                   AS known_profile, {train_test_split_sql("known_profile", "seq")} AS data_split
            FROM {baseline_sql} JOIN {FIRST_PROFILES} USING (client_id)""",
    )
    row_count, errors, baseline_errors = query_single_row(
        input_dir,
        scored_df,
        f"""SELECT count(*), count_if(predicted_profile <> known_profile),
                   count_if(code <> known_profile)
            FROM result JOIN {baseline_sql} USING (client_id) WHERE data_split = 'test'""",
    )
    assert errors <= baseline_errors + 0.05 * row_count + 4


def test_held_out_labels_and_prices_do_not_leak_into_predictions(
    spark, finished, tmp_path
):
    tables = make_edge_case_tables()

    def relabel_test_rows(table_name, label):
        return [
            (*row[:-1], label) if row[0] % 5 == 0 else row for row in tables[table_name]
        ]

    holdout_start = sorted({row[2] for row in tables["prices"] if row[2]})[-25]
    prices = [
        (*row[:3], row[3] * 3) if row[2] and row[3] and row[2] >= holdout_start else row
        for row in tables["prices"]
    ]
    overrides = {
        "candidates": relabel_test_rows("candidates", "Not"),
        "client_profiles": relabel_test_rows("client_profiles", 3),
        "prices": prices,
    }
    modified_dir = write_tables(tmp_path, **tables | overrides)
    columns_by_job = {
        learning.learn_buy_flag: ["seq", "buy_probability"],
        learning.learn_risk_profile: ["client_id", "predicted_profile"],
        learning.learn_price_model: ["ticker", "price_date", "predicted_price"],
    }
    results = run_concurrently(
        spark, *(partial(job, spark, modified_dir) for job in columns_by_job)
    )
    for result_df, (job, columns) in zip(results, columns_by_job.items()):
        original_df, _ = finished(job, "odd")
        assert_same_rows(result_df[columns], original_df[columns])


def test_held_out_classes_and_tickers_do_not_leak_into_predictions(
    spark, folders, finished, tmp_path
):
    tables = make_edge_case_tables()
    pairs = run_query(folders["odd"], _PAIRS).to_pylist()
    held_out = {(pair["client_id"], pair["ticker"]) for pair in pairs if pair["hidden"]}
    holdings = [
        (*lot[:2], "OTHER", *lot[3:]) if lot[1:3] in held_out else lot
        for lot in tables["holdings"]
    ]
    forecasts = [
        (*row[:-1], 3) if row[0] % 5 == 0 else row for row in tables["forecasts"]
    ]
    modified_dir = write_tables(
        tmp_path, **tables | {"holdings": holdings, "forecasts": forecasts}
    )
    jobs = learning.learn_volatility_class, learning.suggest_candidates
    results = run_concurrently(
        spark, *(partial(job, spark, modified_dir) for job in jobs)
    )
    for job, result_df in zip(jobs, results):
        original_df, _ = finished(job, "odd")
        assert_same_rows(
            *(df.drop("known_class", "data_split") for df in (result_df, original_df))
        )


@parametrize_datasets
def test_price_model_is_comparable_to_last_price_baseline(
    spark, folders, finished, tables
):
    input_dir = folders[tables]
    scored_df, output_dir = finished(learning.learn_price_model, tables)
    assert_matches_sql(
        scored_df.where("predicted_price > 0").drop("predicted_price"),
        input_dir,
        f"""WITH held AS (SELECT DISTINCT price_date FROM prices
                          ORDER BY price_date DESC NULLS LAST LIMIT 25)
            SELECT ticker, price_date, price AS actual_price, naive_price
            FROM {SERIES} SEMI JOIN held USING (price_date)
            JOIN (SELECT ticker, arg_max(price, price_date) AS naive_price
                  FROM {SERIES} ANTI JOIN held USING (price_date)
                  GROUP BY ticker HAVING count(*) >= 50) USING (ticker)""",
    )
    pdf = scored_df.toPandas()
    model_error = (pdf.predicted_price / pdf.actual_price - 1).abs().mean()
    naive_error = (pdf.naive_price / pdf.actual_price - 1).abs().mean()
    assert naive_error != model_error <= 1.25 * naive_error + 0.01
    assert read_report(spark, output_dir, "price") == pytest.approx(
        (len(pdf), model_error, naive_error)
    )


@parametrize_datasets
def test_price_paths_cover_180_days_and_are_comparable_to_baseline(
    spark, folders, finished, tables
):
    input_dir = folders[tables]
    paths_df, output_dir = finished(learning.forecast_price_paths, tables)
    assert dict(paths_df.dtypes) == SCHEMAS["forecast_prices"]
    pdf = paths_df.toPandas().sort_values("seq")
    assert pdf.seq.tolist() == list(range(1, len(pdf) + 1))
    price_matrix = pdf.pivot(index="price_date", columns="ticker", values="price")
    assert price_matrix.index.tolist() == [
        date(2023, 12, 29) + timedelta(day) for day in range(181)
    ]
    last_prices = run_query(
        input_dir,
        f"SELECT ticker, arg_max(price, price_date) FROM {SERIES} GROUP BY ticker",
    )
    assert price_matrix.iloc[0].to_dict() == dict(
        zip(*last_prices.to_pydict().values())
    )
    assert (
        (price_matrix / price_matrix.iloc[0])
        .stack(future_stack=True)
        .between(0.5, 2)
        .all()
    )
    is_weekend = [day.weekday() >= 5 for day in price_matrix.index]
    assert (price_matrix.diff()[is_weekend] == 0).all(axis=None)
    report = read_report(spark, output_dir, "price_path")
    assert report.test_rows > 0 and report.model_error <= 1.1 * report.naive_error


def test_price_path_evaluation_avoids_broadcast(spark, folders, monkeypatch):
    plans = []

    def capture_plan(outputs, model_name, metrics_df):
        plans.append(metrics_df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(learning, "_report", capture_plan)
    learning.forecast_price_paths(spark, folders["odd"])
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_sequence_models_fit_and_forecast_autoregressive_returns(spark):
    noise = np.random.default_rng(6).normal(0, 0.01, (40, 301))
    returns = noise.copy()
    for day in range(1, 301):
        returns[:, day] += -0.7 * returns[:, day - 1]
    prices = 50 * np.exp(returns.cumsum(axis=1))
    days = pd.bdate_range("2022-01-03", periods=301).date
    history = [
        (n, days[day], float(price))
        for (n, day), price in np.ndenumerate(prices[:, :-1])
    ]
    series_df = spark.createDataFrame(
        history, "ticker int, price_date date, price double"
    )
    models = price_paths.train(series_df)
    next_day_df = price_paths.predict(models, F.lit(days[-2])).where(
        F.col("price_date") == days[-1]
    )
    predictions = next_day_df.orderBy("ticker").toPandas()
    assert np.stack(predictions.weights)[:, 0] == pytest.approx(-0.7, abs=0.1)
    naive_error = np.abs(prices[:, -2] / prices[:, -1] - 1).mean()
    assert np.abs(predictions.price / prices[:, -1] - 1).mean() < 0.9 * naive_error


def best_kmeans_inertia(points, n_init=60):
    """Return the lowest sum of squared distances over ``n_init`` runs of standard k-means."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = rng.choice(unique_points, 5, replace=False)
        for _ in range(40):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia


def assert_good_segments(pdf):
    points = pdf[segments.SHARE_COLUMNS]
    assert set(pdf.segment) == set(range(5))
    assert pdf.groupby(segments.SHARE_COLUMNS).segment.nunique().max() == 1
    inertia = (
        np.square(points - points.groupby(pdf.segment).transform("mean"))
        .to_numpy()
        .sum()
    )
    assert inertia <= 1.3 * best_kmeans_inertia(points.to_numpy()) + 1e-20


@parametrize_datasets
def test_segments_have_near_optimal_inertia(spark, folders, finished, tables):
    segmented_df, _ = finished(learning.client_segments, tables)
    shares_sql = ", ".join(
        f"sum(if(risk_class = {n}, market_value, 0)) / sum(market_value) AS share_{n}"
        for n in (1, 2, 3)
    )
    assert_matches_sql(
        segmented_df.drop("segment"),
        folders[tables],
        f"""SELECT client_id, {shares_sql} FROM holdings JOIN {FIRST_FORECASTS} USING (ticker)
            WHERE client_id IS NOT NULL AND risk_class IN (1, 2, 3) AND {is_valid_price("market_value")}
            GROUP BY client_id""",
    )
    assert_good_segments(segmented_df.toPandas())


def compute_segments(spark, first_shares):
    shares_df = spark.createDataFrame(
        [(x, 1 - x, 0.0) for x in first_shares], segments.SHARE_COLUMNS
    )
    return segments.with_segment(
        shares_df, segments.fit_segment_centroids(shares_df)
    ).toPandas()


@pytest.mark.parametrize(
    "first_shares",
    [
        [0.3 + n * 1e-7 for n in range(40)],
        [n / 50 for n in range(51)] + [0.0, 0.04, 0.08, 0.12] * 3000,
        [0.0, 0.1, 0.1001, 0.9, 1.0],
    ],
    ids=["nearly_equal", "a_few_crowds", "five_points"],
)
def test_edge_case_distributions_yield_five_low_inertia_segments(spark, first_shares):
    assert_good_segments(compute_segments(spark, first_shares))


def test_nearby_dense_clusters_in_large_grid_get_separate_segments(spark):
    cluster_size = 10_000_000
    clusters = [(0.2502, 0.2654), (0.2654, 0.2502)]
    grid_df = spark.range(340 * 340).selectExpr(
        "(id div 340) / 1024", "id % 340 / 1024"
    )
    clusters_df = spark.range(2 * cluster_size).selectExpr(
        *(f"if(id % 2 = 0, {a}D, {b}D)" for a, b in clusters)
    )
    shares_df = (
        grid_df.union(clusters_df).toDF("x", "y").selectExpr("x", "y", "1 - x - y")
    )
    shares_df = shares_df.toDF(*segments.SHARE_COLUMNS)
    centroids = np.array(
        segments.fit_segment_centroids(shares_df).drop("segment").collect()
    )

    points_2d = np.vstack([np.indices((340, 340)).reshape(2, -1).T / 1024, clusters])
    points = np.column_stack([points_2d, 1 - points_2d.sum(axis=1)])
    weights = np.append(np.ones(340 * 340), [cluster_size, cluster_size])
    # 921 is the lowest inertia over many runs of weighted k-means on these points.
    assert (
        weights @ np.square(points[:, None] - centroids).sum(axis=2).min(axis=1)
        <= 1.3 * 921
    )


def test_fewer_distinct_points_yield_fewer_segments(spark):
    assert compute_segments(spark, [0.0, 0.0, 1.0]).segment.tolist() == [0, 0, 1]


def make_overlapping_portfolios(spark):
    rng = np.random.default_rng(1)
    pairs = [
        (f"C{client}", f"T{ticker}")
        for client in range(40)
        for ticker in rng.choice(30, 1 + client % 30, replace=False)
    ]
    holdings_df = spark.createDataFrame(pairs, "client_id string, ticker string")
    return holdings_df.coalesce(1).localCheckpoint()


def test_suggestions_beat_popularity_baseline_on_sparse_holdings(spark, tmp_path):
    rng = np.random.default_rng(0)
    lots = [
        (f"C{client}", f"T{client % 40}-{ticker}", 1, 1, 1)
        for client in range(3000)
        for ticker in rng.choice(150, 6, replace=False)
    ]
    output_dir = str(tmp_path / "out")
    learning.suggest_candidates(
        spark, write_tables(tmp_path, holdings=with_seq(lots)), output_dir
    )
    _, model_rate, baseline_rate = read_report(spark, output_dir, "suggestion")
    assert model_rate > 0.02 > 5 * baseline_rate
