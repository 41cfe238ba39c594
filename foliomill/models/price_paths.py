"""Forecast price paths with a per-ticker autoregressive (AR) model of daily log returns.

One year of returns gives noisy per-ticker estimates, so drift and autocorrelations are shrunk toward
the market-wide means. A weighted average of valid autocorrelations is also valid, which keeps every
model stable over any forecast horizon.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.distributed.ordered import with_row_number
from foliomill.distributed.tiles import repartition_by_keys
from foliomill.functions.linear_algebra import (
    forecast_cumulative_sums,
    solve_yule_walker,
)
from foliomill.functions.numbers import clamp, zero_if_null
from foliomill.operators.prices import ticker_date_window
from foliomill.storage.workspace import materialize

AR_ORDER = 5
DAYS_AHEAD = 180

_LAGS = range(1, AR_ORDER + 1)
# Clip log returns so that unadjusted stock splits are not mistaken for trends.
_MAX_ABS_RETURN = 0.15
# Weight of the market prior, expressed as an equivalent number of observed returns.
_MARKET_PRIOR_WEIGHT = 1_000
_WORKDAYS_PER_WEEK = 5


def train(price_series: DataFrame) -> DataFrame:
    """Fit one model per ticker: ``last_price``, ``drift``, AR ``weights`` and ``recent`` residuals."""
    estimates = materialize(_estimate_ticker_params(price_series))
    param_names = ["drift", *(f"correlation_{lag}" for lag in _LAGS)]
    n_obs = F.col("returns")
    means = {
        name: F.try_divide(F.sum(n_obs * F.col(name)), F.sum(n_obs))
        for name in param_names
    }
    prior = estimates.agg(
        *(zero_if_null(mean).alias(name) for name, mean in means.items())
    ).first()

    def shrink_to_prior(name: str) -> Column:
        weighted_estimate = n_obs * zero_if_null(name)
        return (weighted_estimate + _MARKET_PRIOR_WEIGHT * prior[name]) / (
            n_obs + _MARKET_PRIOR_WEIGHT
        )

    @F.pandas_udf("array<double>")
    def ar_weights_udf(correlations: pd.Series) -> pd.Series:
        return pd.Series(list(solve_yule_walker(np.stack(correlations.to_numpy()))))

    return estimates.select(
        "ticker",
        "last_price",
        shrink_to_prior("drift").alias("drift"),
        ar_weights_udf(F.array(*map(shrink_to_prior, param_names[1:]))).alias(
            "weights"
        ),
        "recent",
    )


def _estimate_ticker_params(price_series: DataFrame) -> DataFrame:
    log_return = F.ln("price") - F.ln(F.lag("price").over(ticker_date_window()))
    residual = F.col("log_return") - F.avg("log_return").over(
        Window.partitionBy("ticker")
    )
    lagged = (
        price_series.withColumn("log_return", clamp(log_return, _MAX_ABS_RETURN))
        .withColumn("lag_0", zero_if_null(residual))
        .withColumns(
            {
                f"lag_{lag}": F.lag("lag_0", lag, 0.0).over(ticker_date_window())
                for lag in _LAGS
            }
        )
    )

    def sum_products(lag: int) -> Column:
        return F.sum(F.col("lag_0") * F.col(f"lag_{lag}"))

    return lagged.groupBy("ticker").agg(
        F.count("log_return").alias("returns"),
        F.max_by("price", "price_date").alias("last_price"),
        F.avg("log_return").alias("drift"),
        F.array(*(F.max_by(f"lag_{lag - 1}", "price_date") for lag in _LAGS)).alias(
            "recent"
        ),
        *(
            F.try_divide(sum_products(lag), sum_products(0)).alias(f"correlation_{lag}")
            for lag in _LAGS
        ),
    )


def predict(
    models: DataFrame, origin: Column, days_ahead: int = DAYS_AHEAD
) -> DataFrame:
    """Forecast a ``price`` per model and ``price_date``, starting with ``day`` 0 at ``origin``.

    Day 0 has the last known price. The model advances one step per workday and is flat on weekends.
    """
    return (
        _with_cumulative_residuals(repartition_by_keys(models, "ticker"), days_ahead)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days_ahead))))
        .withColumn("price_date", F.date_add(origin, "day"))
        .select(
            *models.columns, "day", "price_date", _forecast_price(origin).alias("price")
        )
    )


def predict_held_out(
    models: DataFrame, origin: Column, held_out: DataFrame
) -> DataFrame:
    """Return ``predicted_price`` and ``naive_price`` for each ``actual_price`` within the horizon.

    Models are joined to actual prices before forecasting. Otherwise Spark would estimate the exploded
    paths to be as small as the models and collect them on the driver for a broadcast join.
    """
    in_horizon = held_out.where(
        F.date_diff("price_date", origin).between(0, DAYS_AHEAD)
    )
    actuals = F.collect_list(F.struct("price_date", "actual_price")).alias("actuals")
    models_with_actuals = (
        in_horizon.groupBy("ticker").agg(actuals).join(models.hint("merge"), "ticker")
    )
    return (
        _with_cumulative_residuals(models_with_actuals, DAYS_AHEAD)
        .select("*", F.inline("actuals"))
        .select(
            "ticker",
            "price_date",
            "actual_price",
            _forecast_price(origin).alias("predicted_price"),
            F.col("last_price").alias("naive_price"),
        )
    )


def forecast_prices(models: DataFrame, origin: Column) -> DataFrame:
    """Return forecasts as ``(seq, ticker, price_date, price)``, numbered by ticker and then date."""
    paths = predict(with_row_number(models, [], ["ticker"], "ticker_no"), origin)
    seq = F.col("ticker_no") * (DAYS_AHEAD + 1) + F.col("day") + 1
    return paths.select(seq.alias("seq"), "ticker", "price_date", "price")


def _with_cumulative_residuals(models: DataFrame, steps: int) -> DataFrame:
    @F.pandas_udf("array<double>")
    def cumulative_residuals_udf(
        weights: pd.Series, recent_residuals: pd.Series
    ) -> pd.Series:
        matrices = np.stack(weights.to_numpy()), np.stack(recent_residuals.to_numpy())
        return pd.Series(list(forecast_cumulative_sums(*matrices, steps)))

    return models.withColumn(
        "surprise_sums", cumulative_residuals_udf("weights", "recent")
    )


def _forecast_price(origin: Column) -> Column:
    """Compute the price on ``price_date`` from drift and cumulative residuals (``surprise_sums``)."""
    steps = _workday_index(F.col("price_date")) - _workday_index(origin)
    return F.col("last_price") * F.exp(
        steps * F.col("drift") + F.get("surprise_sums", steps)
    )


def _workday_index(date_col: Column) -> Column:
    """Map a date to an index that increments on each workday (Monday to Friday)."""
    weeks = F.floor((F.unix_date(date_col) - F.weekday(date_col)) / 7).cast("int")
    return weeks * _WORKDAYS_PER_WEEK + F.least(
        F.weekday(date_col) + 1, F.lit(_WORKDAYS_PER_WEEK)
    )
