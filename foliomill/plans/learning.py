"""Jobs that train and save a model, publish its predictions, and report holdout metrics."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.distributed.together import run_concurrently
from foliomill.functions.rules import TRADING_DAYS_PER_MONTH
from foliomill.models import (
    classifiers,
    price_model,
    price_paths,
    segments,
    suggestions,
)
from foliomill.models.store import save_model
from foliomill.operators.prices import Calendar, build_price_series
from foliomill.sources.inputs import read_inputs
from foliomill.sources.tables import Outputs
from foliomill.storage.workspace import materialize

log = logging.getLogger(__name__)


def learn_buy_flag(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier to predict the supplied buy flag from forecasts, and score all candidates.

    This imputes the flag for candidates where it is missing or invalid, which would otherwise
    never be bought.
    """
    dataset = classifiers.build_buy_flag_examples(
        read_inputs(spark, input_dir).candidates
    )
    return _classify(Outputs(spark, output_dir), dataset, classifiers.BUY_FLAG_TASK)


def learn_volatility_class(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on price history, and predict the risk class of unlabeled tickers."""
    inputs = read_inputs(spark, input_dir)
    series = build_price_series(inputs.prices)
    dataset = materialize(
        classifiers.build_volatility_dataset(series, inputs.forecasts)
    )
    return _classify(
        Outputs(spark, output_dir), dataset, classifiers.VOLATILITY_CLASS_TASK
    )


def learn_risk_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on client holdings, and infer missing or invalid risk profiles.

    A client without a valid profile gets no advice unless their request specifies a risk class.
    """
    inputs = read_inputs(spark, input_dir)
    dataset = materialize(
        classifiers.build_risk_profile_dataset(
            inputs.client_profiles, inputs.holdings, inputs.forecasts
        )
    )
    return _classify(Outputs(spark, output_dir), dataset, classifiers.RISK_PROFILE_TASK)


def learn_price_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one price model across all tickers, holding out the last month for testing.

    Returns each held-out price with the model's prediction and a naive baseline, which is the
    last price before that month.
    """
    prices = read_inputs(spark, input_dir).prices
    outputs = Outputs(spark, output_dir)
    series = materialize(build_price_series(prices))
    train_df, test_df = _split_train_test(
        series, _start_of_last_month(Calendar(prices))
    )
    model = price_model.train(train_df)
    predictions = _publish(
        outputs, "price", model, price_model.predict(model, train_df, test_df)
    )
    _report(outputs, "price", price_model.compute_prediction_errors(predictions))
    return predictions


def forecast_price_paths(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a sequence model per ticker and publish daily price forecasts for the next 180 days.

    The result has the same layout as ``forecast_prices``, starting on the last day of the history.
    The report evaluates separate models trained with the last month held out.
    """
    prices = read_inputs(spark, input_dir).prices
    outputs = Outputs(spark, output_dir)
    calendar = Calendar(prices)
    series = materialize(build_price_series(prices))

    def train_and_forecast() -> DataFrame:
        models = outputs.publish("price_path_models", price_paths.train(series))
        paths = price_paths.forecast_prices(models, calendar.date_of(len(calendar) - 1))
        return outputs.publish("price_paths", paths)

    def evaluate_on_last_month() -> None:
        test_start_date = _start_of_last_month(calendar)
        train_df, test_df = _split_train_test(series, test_start_date)
        origin = F.date_sub(test_start_date, 1)
        predictions = price_paths.predict_held_out(
            price_paths.train(train_df), origin, test_df
        )
        _report(
            outputs, "price_path", price_model.compute_prediction_errors(predictions)
        )

    return run_concurrently(spark, train_and_forecast, evaluate_on_last_month)[0]


def client_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster clients into five segments by their portfolio allocation across risk classes.

    The centroids are saved so that new clients can be assigned to a segment later.
    """
    inputs = read_inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    shares = materialize(
        segments.compute_risk_class_shares(inputs.holdings, inputs.forecasts)
    )
    centroids = outputs.publish(
        "segment_centres", segments.fit_segment_centroids(shares)
    )
    return segments.with_segment(shares, centroids)


def suggest_candidates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    peer_groups: int = suggestions.PEER_GROUPS,
) -> DataFrame:
    """Suggest five new tickers for each client, based on the holdings of similar clients.

    The newest ticker in each larger portfolio is held out from training to measure the hit rate.
    Every ticker a client holds generates candidates, but the client contributes training data to
    at most ``peer_groups`` groups. Raising it improves suggestions at a proportional cost.
    """
    holdings = read_inputs(spark, input_dir).holdings
    outputs = Outputs(spark, output_dir)
    pairs = materialize(suggestions.with_hidden_pairs(holdings))
    train_df = pairs.where("NOT hidden").drop("hidden")
    peers = outputs.publish(
        "suggestion_peers", suggestions.peer_groups(train_df, peer_groups)
    )
    popularity = outputs.publish(
        "suggestion_model", suggestions.learn_popularity(train_df, peers)
    )
    suggestions_df = outputs.publish(
        "suggestions", suggestions.suggest(popularity, train_df)
    )
    _report(
        outputs, "suggestion", suggestions.hit_rates(suggestions_df, popularity, pairs)
    )
    return suggestions_df


def _classify(
    outputs: Outputs, dataset: DataFrame, task: classifiers.ClassificationTask
) -> DataFrame:
    model = classifiers.train(dataset, task)
    predictions = _publish(outputs, task.name, model, task.score(model, dataset))
    _report(outputs, task.name, classifiers.evaluate_accuracy(predictions, task))
    return predictions


def _publish(
    outputs: Outputs, model_name: str, model: PipelineModel, scores: DataFrame
) -> DataFrame:
    published_df, _ = run_concurrently(
        scores.sparkSession,
        lambda: outputs.publish(f"{model_name}_scores", scores),
        lambda: save_model(outputs, f"{model_name}_model", model),
    )
    return published_df


def _start_of_last_month(calendar: Calendar) -> Column:
    return calendar.date_of(calendar.first_of_latest(TRADING_DAYS_PER_MONTH))


def _split_train_test(
    series: DataFrame, test_start_date: Column
) -> tuple[DataFrame, DataFrame]:
    is_test = F.col("price_date") >= test_start_date
    test_df = series.where(is_test).withColumnRenamed("price", "actual_price")
    return series.where(~is_test), test_df


def _report(outputs: Outputs, model_name: str, metrics: DataFrame) -> None:
    published_df = outputs.publish(f"{model_name}_report", metrics)
    log.info(
        "Held-out results of the %s job: %s", model_name, published_df.first().asDict()
    )
