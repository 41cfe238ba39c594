"""Classifiers that impute missing buy flags, ticker risk classes and client risk profiles.

Each has a function that builds its examples: rows with feature columns, a zero-based ``label``
(null if unknown) and a ``data_split``. Features never depend on labels, and models are fitted only
on 'train' rows, so the accuracy on 'test' rows is free of label leakage.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import first_per_key, skew_join
from foliomill.functions.numbers import (
    clamp,
    zero_if_null,
    positive_or_null,
    relative_change,
    round_score,
    sum_where,
)
from foliomill.functions.rules import RISK_CLASSES, valid_risk_or_null
from foliomill.operators.exposure import get_ticker_risk_classes
from foliomill.operators.prices import with_returns
from foliomill.operators.triage import get_first_profiles
from foliomill.storage.workspace import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# A labelled row is held out for testing if its seq is a multiple of this.
TEST_EVERY = 5
MIN_RETURNS = 25
BUY_FLAGS = ["Not", "Buy"]

# Daily returns beyond this are mostly unadjusted splits, and say little about volatility.
_OUTLIER_RETURN_THRESHOLD = 0.1
_TYPICAL_RETURN = 0.015
# Weight of the blank example added for each label, so that training works however few rows exist.
_PRIOR_WEIGHT = 1e-3


class ClassificationTask(NamedTuple):
    """Classifier configuration: the number of classes, feature columns and scoring function.

    The output of ``score`` has the columns ``known_<target>`` and ``predicted_<target>``.
    """

    name: str
    target: str
    labels: int
    score: Callable[[PipelineModel, DataFrame], DataFrame]
    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()


def _assign_data_split(label: Column, seq_col: str) -> Column:
    is_test = F.col(seq_col) % TEST_EVERY == 0
    return F.when(label.isNull(), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)


def _risk_label(risk_col: str, seq_col: str, output_col: str) -> dict[str, Column]:
    known_risk = valid_risk_or_null(risk_col)
    return {
        output_col: known_risk,
        "label": known_risk - RISK_CLASSES[0],
        "data_split": _assign_data_split(known_risk, seq_col),
    }


def train(examples: DataFrame, task: ClassificationTask) -> PipelineModel:
    """Fit a logistic regression on the 'train' split, aggregating duplicates into weighted rows."""
    feature_cols = [*task.numbers, *task.categories]
    weighted_examples = (
        examples.where(F.col("data_split") == TRAIN)
        .groupBy("label", *feature_cols)
        .agg(F.count("*").cast("double").alias("weight"))
    )
    blank_features = [F.lit(0.0)] * len(task.numbers) + [F.lit("")] * len(
        task.categories
    )
    prior_examples = examples.sparkSession.range(task.labels, numPartitions=1).select(
        F.col("id").cast("int"), *blank_features, F.lit(_PRIOR_WEIGHT)
    )
    if task.categories:
        encoder = FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=2**14
        )
    else:
        encoder = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[encoder, regression]).fit(
        materialize(weighted_examples.union(prior_examples))
    )


def evaluate_accuracy(predictions: DataFrame, task: ClassificationTask) -> DataFrame:
    """Return one row with the row count, error count and accuracy of the 'test' split."""
    is_error = F.col(f"known_{task.target}") != F.col(f"predicted_{task.target}")
    return predictions.where(F.col("data_split") == TEST).agg(
        F.count("*").alias("test_rows"),
        F.count_if(is_error).alias("test_errors"),
        F.try_divide(F.count_if(~is_error), F.count("*")).alias("test_accuracy"),
    )


def build_buy_flag_examples(candidates: DataFrame) -> DataFrame:
    """Build candidate features: a trend/sentiment feature cross, risk class and predicted gains."""
    flag = F.col("buy_flag")
    known_flag = F.when(flag.isin(BUY_FLAGS), flag)

    def compute_gain(end_col: str, start_col: str) -> Column:
        return clamp(
            zero_if_null(relative_change(end_col, positive_or_null(F.col(start_col)))),
            0.5,
        )

    return candidates.select(
        "seq",
        known_flag.alias("known_flag"),
        (known_flag == BUY_FLAGS[1]).cast("int").alias("label"),
        _assign_data_split(known_flag, "seq").alias("data_split"),
        F.xxhash64("trend_180", F.lit("with"), "sentiment")
        .cast("string")
        .alias("outlook"),
        valid_risk_or_null("risk_class").cast("string").alias("risk_code"),
        compute_gain("day_90", "day_30").alias("early_gain"),
        compute_gain("day_180", "day_90").alias("late_gain"),
    )


def score_buy_flags(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each candidate's buy probability and predicted flag."""
    probability = round_score(vector_to_array("probability")[1])
    predicted_flag = F.when(probability > 0.5, BUY_FLAGS[1]).otherwise(BUY_FLAGS[0])
    return model.transform(examples).select(
        "seq",
        "known_flag",
        "data_split",
        probability.alias("buy_probability"),
        predicted_flag.alias("predicted_flag"),
    )


def build_volatility_dataset(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build daily volatility features and risk labels for tickers with enough price history."""
    clipped_return = clamp(F.col("daily_return"), _OUTLIER_RETURN_THRESHOLD)

    def log_scale(volatility: Column) -> Column:
        return clamp(F.ln(volatility / _TYPICAL_RETURN + 1e-9), 1.5)

    ticker_features = (
        with_returns(prices)
        .groupBy("ticker")
        .agg(
            F.count("daily_return").alias("returns"),
            F.stddev_samp("daily_return").alias("return_sd"),
            log_scale(F.stddev_samp(clipped_return)).alias("spread"),
            log_scale(F.avg(F.abs(clipped_return))).alias("mean_move"),
        )
        .where(F.col("returns") >= MIN_RETURNS)
    )
    supplied_classes = first_per_key(forecasts, "ticker").select(
        "ticker", "seq", "risk_class"
    )
    labelled = ticker_features.join(supplied_classes, "ticker", "left")
    return labelled.withColumns(_risk_label("risk_class", "seq", "known_class"))


def score_volatility_classes(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each ticker's supplied and predicted risk class."""
    predicted_class = _predicted_risk_class().alias("predicted_class")
    predictions = model.transform(examples)
    return predictions.select(
        "ticker", "return_sd", "known_class", "data_split", predicted_class
    )


def build_risk_profile_dataset(
    profiles: DataFrame, holdings: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Build features for profiled clients from their share of lots and value in each risk class."""
    gross_value = F.abs("market_value")
    lot_counts = {
        risk_class: F.count_if(F.col("risk_class") == risk_class)
        for risk_class in RISK_CLASSES
    }
    max_lot_count = F.greatest(*lot_counts.values())
    most_common_class = F.coalesce(
        *(
            F.when(count == max_lot_count, risk_class)
            for risk_class, count in lot_counts.items()
        )
    )
    features = []
    for risk_class in RISK_CLASSES:
        class_value = sum_where(F.col("risk_class") == risk_class, gross_value)
        features += [
            (lot_counts[risk_class] / F.count("*")).alias(f"lots_{risk_class}"),
            zero_if_null(F.try_divide(class_value, F.sum(gross_value))).alias(
                f"value_{risk_class}"
            ),
            (most_common_class == risk_class)
            .cast("double")
            .alias(f"leads_{risk_class}"),
        ]
    return (
        skew_join(holdings, get_ticker_risk_classes(forecasts), "ticker")
        .groupBy("client_id")
        .agg(*features)
        .join(get_first_profiles(profiles), "client_id")
        .withColumns(_risk_label("risk_profile", "profile_seq", "known_profile"))
    )


def score_risk_profiles(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each client's stored and predicted risk profile."""
    predicted_profile = _predicted_risk_class().alias("predicted_profile")
    return model.transform(examples).select(
        "client_id", "known_profile", "data_split", predicted_profile
    )


def _predicted_risk_class() -> Column:
    return F.col("prediction").cast("int") + RISK_CLASSES[0]


BUY_FLAG_TASK = ClassificationTask(
    name="buy_flag",
    target="flag",
    labels=len(BUY_FLAGS),
    score=score_buy_flags,
    numbers=("early_gain", "late_gain"),
    categories=("outlook", "risk_code"),
)
VOLATILITY_CLASS_TASK = ClassificationTask(
    name="volatility_class",
    target="class",
    labels=len(RISK_CLASSES),
    score=score_volatility_classes,
    numbers=("spread", "mean_move"),
)
RISK_PROFILE_TASK = ClassificationTask(
    name="risk_profile",
    target="profile",
    labels=len(RISK_CLASSES),
    score=score_risk_profiles,
    numbers=tuple(
        f"{prefix}_{risk_class}"
        for prefix in ("lots", "value", "leads")
        for risk_class in RISK_CLASSES
    ),
)
