"""A pooled regression across all tickers that forecasts prices over the coming weeks.

The log return from the forecast origin is modelled as a market-wide drift plus a weighted sum of
the ticker's own recent returns, each scaled by the forecast horizon.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.numbers import (
    clamp,
    zero_if_null,
    relative_change,
    round_score,
)
from foliomill.operators.prices import ticker_date_window

MIN_PRIOR_PRICES = 50

_LOOKBACKS = (1, 5, 25)
_STEPS_AHEAD = (1, 5, 10, 15, 20, 25)
_FEATURES = ["months_ahead", *(f"move_{lookback}" for lookback in _LOOKBACKS)]
# Clip log returns at this magnitude so that unadjusted splits do not dominate the fit.
_MAX_PRICE_CHANGE = 0.3
# Prices are close to a random walk, so the fit is strongly regularised towards a zero return.
_RIDGE_REG_PARAM = 0.05


def _with_lookback_returns(prices: DataFrame) -> DataFrame:
    def compute_lookback_return(lookback: int) -> Column:
        log_return = F.ln(
            F.col("price") / F.lag("price", lookback).over(ticker_date_window())
        )
        return clamp(zero_if_null(log_return), _MAX_PRICE_CHANGE)

    return prices.withColumns(
        {
            f"move_{lookback}": compute_lookback_return(lookback)
            for lookback in _LOOKBACKS
        }
    )


def _scale_features_to_horizon(origins: DataFrame, days_ahead: Column) -> DataFrame:
    months_ahead = days_ahead / 30
    scaled_returns = {
        name: F.col(name) * F.sqrt(months_ahead) for name in _FEATURES[1:]
    }
    return origins.withColumns({"months_ahead": months_ahead, **scaled_returns})


def train(prices: DataFrame) -> PipelineModel:
    """Fit the model in one pass. Each row is a forecast origin, with horizons assigned round-robin."""
    observation = F.struct("price_date", "price")
    future_observations = F.array(
        *(
            F.lead(observation, steps).over(ticker_date_window())
            for steps in _STEPS_AHEAD
        )
    )
    horizon_index = F.row_number().over(ticker_date_window()) % len(_STEPS_AHEAD)
    origins = _with_lookback_returns(prices).withColumn(
        "target", F.get(future_observations, horizon_index)
    )
    log_return = clamp(F.ln("target.price") - F.ln("price"), _MAX_PRICE_CHANGE)
    examples = _scale_features_to_horizon(
        origins.where(F.isnotnull("target")),
        F.datediff("target.price_date", "price_date"),
    ).select(*_FEATURES, log_return.alias("label"))
    # Add one zero-return example per feature so that the fit is well defined for any price history.
    prior_examples = prices.sparkSession.range(len(_FEATURES), numPartitions=1).select(
        *(
            (F.col("id") == index).cast("double") / 100
            for index in range(len(_FEATURES))
        ),
        F.lit(0.0),
    )
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        GeneralizedLinearRegression(fitIntercept=False, regParam=_RIDGE_REG_PARAM),
    ]
    return Pipeline(stages=stages).fit(examples.union(prior_examples))


def predict(
    model: PipelineModel, prices: DataFrame, target_dates: DataFrame
) -> DataFrame:
    """Add ``naive_price`` (the latest in ``prices``) and ``predicted_price`` to future dates.

    ``target_dates`` has ``ticker`` and ``price_date``. Tickers with too little history are dropped.
    """
    numbered_prices = _with_lookback_returns(prices).withColumns(
        {
            "entries": F.row_number().over(ticker_date_window()),
            "next_price": F.lead("price").over(ticker_date_window()),
        }
    )
    latest_prices = numbered_prices.where(
        F.isnull("next_price") & (F.col("entries") >= MIN_PRIOR_PRICES)
    )
    origins = latest_prices.withColumnsRenamed(
        {"price_date": "origin_date", "price": "naive_price"}
    )
    examples = _scale_features_to_horizon(
        target_dates.join(origins, "ticker"), F.datediff("price_date", "origin_date")
    )
    predicted_price = F.col("naive_price") * F.exp(
        clamp(round_score(F.col("prediction")), _MAX_PRICE_CHANGE)
    )
    predictions = model.transform(examples)
    return predictions.select(
        *target_dates.columns, "naive_price", predicted_price.alias("predicted_price")
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute relative error of the model and the naive baseline."""

    def mean_relative_error(price_col: str) -> Column:
        return F.avg(F.abs(relative_change(price_col, "actual_price")))

    return predictions.agg(
        F.count("*").alias("test_rows"),
        mean_relative_error("predicted_price").alias("model_error"),
        mean_relative_error("naive_price").alias("naive_error"),
    )
