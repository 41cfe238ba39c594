"""Find highly correlated ticker pairs using locality-sensitive hashing (LSH) to avoid a cross join.

The correlation of two return vectors is their dot product after centring and L2 normalisation.
Random hyperplane LSH (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)
hashes correlated vectors to the same bucket far more often than uncorrelated ones. Pairs in each
bucket are prefiltered in half precision, and exact correlations are computed only for those left.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.distributed.tiles import TILE_COLUMNS, replicate_to_tiles
from foliomill.distributed.vectors import dot, squared_norm
from foliomill.functions.linear_algebra import (
    find_similar_pairs,
    hyperplane_lsh_keys,
    pack_unit_vectors,
)
from foliomill.operators.prices import build_return_vectors
from foliomill.storage.workspace import materialize

MIN_RETURN_COUNT = 50
CORRELATION_THRESHOLD = 0.8
# Probability of missing a pair exactly at the threshold. It is lower for more correlated pairs.
FALSE_NEGATIVE_RATE = 0.005

_BUCKET_SIZE = 1024
_MIN_BITS_PER_BAND = 3
_SCREENING_MARGIN = 0.005


def compute_centred_returns(prices: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(ticker, vector, variance)`` for tickers with enough returns, and the vector size.

    Vectors are centred and scaled so that their dot products are sample covariances. Tickers whose
    variance overflows because of extreme prices are dropped.
    """
    return_vectors, num_days = build_return_vectors(prices)
    scale = math.sqrt(max(num_days - 1, 1))
    # Special-case constant vectors so that rounding error cannot give them a non-zero variance.
    is_constant = F.array_min("returns") == F.array_max("returns")
    mean = F.when(is_constant, F.get("returns", 0)).otherwise(
        F.col("return_sum") / max(num_days, 1)
    )
    vector = F.zip_with(
        "returns",
        F.array_repeat(mean, num_days),
        lambda value, centre: (value - centre) / scale,
    )
    centred = return_vectors.where(F.col("return_count") >= MIN_RETURN_COUNT).select(
        "ticker", vector.alias("vector")
    )
    with_variance = materialize(centred.withColumn("variance", squared_norm("vector")))
    return with_variance.where(F.col("variance") < math.inf), num_days


def find_correlated_tickers(
    prices: DataFrame, threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Return ticker pairs whose daily returns have a correlation of at least ``threshold``.

    Correlations are exact and there are no false positives, but LSH may miss a few pairs.
    """
    vectors = compute_centred_returns(prices)[0].where(F.col("variance") > 0)
    pairs = _find_lsh_candidate_pairs(vectors, threshold)
    for side in ("a", "b"):
        suffixed_vectors = vectors.toDF(*(f"{name}_{side}" for name in vectors.columns))
        pairs = skew_join(pairs, suffixed_vectors, f"ticker_{side}")
    correlation = dot("vector_a", "vector_b") / (
        F.sqrt("variance_a") * F.sqrt("variance_b")
    )
    return pairs.where(correlation >= threshold).select(
        "ticker_a", "ticker_b", F.least(correlation, F.lit(1.0)).alias("correlation")
    )


def _choose_lsh_params(num_tickers: int, threshold: float) -> tuple[int, int]:
    """Return the band count and bits per band for the target false negative rate and bucket size."""
    bits = max(
        _MIN_BITS_PER_BAND, math.ceil(math.log2(max(num_tickers, 1) / _BUCKET_SIZE))
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return (
        math.ceil(
            math.log(FALSE_NEGATIVE_RATE)
            / math.log(max(1 - collision_prob, FALSE_NEGATIVE_RATE))
        ),
        bits,
    )


def _find_lsh_candidate_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    bands, bits = _choose_lsh_params(vectors.count(), threshold)
    min_similarity = threshold - _SCREENING_MARGIN

    @F.pandas_udf("keys array<bigint>, packed binary")
    def compute_sketches(batch: pd.Series) -> pd.DataFrame:
        matrix = np.stack(batch.to_numpy())
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        keys = list(hyperplane_lsh_keys(unit_vectors, bands, bits))
        return pd.DataFrame({"keys": keys, "packed": pack_unit_vectors(unit_vectors)})

    def find_pairs_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return find_similar_pairs(tile, min_similarity)

    sketches = materialize(
        vectors.select("ticker", compute_sketches("vector").alias("sketch"))
    )
    bucket_columns = ["band", "key"]
    buckets = sketches.select(
        "ticker", "sketch.packed", F.posexplode("sketch.keys").alias(*bucket_columns)
    )
    return (
        replicate_to_tiles(buckets, bucket_columns, "ticker", 2 * _BUCKET_SIZE)
        .groupBy(*bucket_columns, *TILE_COLUMNS)
        .applyInPandas(find_pairs_in_tile, "one string, other string")
        .selectExpr("least(one, other) AS ticker_a", "greatest(one, other) AS ticker_b")
        .distinct()
    )
