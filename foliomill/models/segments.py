"""Segment clients by their allocation across risk classes, using k-means clustering."""

import json
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join, drop_null_keys
from foliomill.functions.numbers import sum_where
from foliomill.functions.rules import RISK_CLASSES
from foliomill.operators.exposure import get_ticker_risk_classes
from foliomill.storage.workspace import materialize

NUM_SEGMENTS = 5
SHARE_COLUMNS = [f"share_{code}" for code in RISK_CLASSES]

Centroids = list[list[float]]

_NUM_INITS = 24
# Stop Lloyd's algorithm when an iteration reduces the best inertia by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.002
# Grid resolutions in cells per unit share, coarse to fine. The finest separates all distinct points.
_GRID_STEPS = [2**bits for bits in range(6, 60, 6)] + [2.0**1023]
# Stop refining the grid once within-cell inertia is at most this fraction of the clustering's inertia.
_MAX_QUANTIZATION_ERROR = 0.05


def compute_risk_class_shares(holdings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute each client's share of market value per risk class, over positive, classified lots."""
    lots = drop_null_keys(holdings, "client_id").where(F.col("market_value") > 0)
    shares = (
        (
            sum_where(F.col("risk_class") == code, "market_value")
            / F.sum("market_value")
        ).alias(name)
        for code, name in zip(RISK_CLASSES, SHARE_COLUMNS)
    )
    return (
        skew_join(lots, get_ticker_risk_classes(forecasts), "ticker")
        .groupBy("client_id")
        .agg(*shares)
    )


def fit_segment_centroids(shares: DataFrame) -> DataFrame:
    """Fit up to five centroids with multi-start k-means, returning each ``segment`` and its shares.

    Initialization and Lloyd iterations aggregate over all runs at once, and only centroids are
    collected. They operate on any number of weighted grid cells, refined until the quantization
    error is small enough. MLlib's k-means is unsuitable because its initialization ignores weights.
    """
    for resolution in _GRID_STEPS:
        cells = materialize(_aggregate_grid_cells(shares, resolution))
        inertia, centroids = _run_lloyd_iterations(cells, _init_centroids(cells))
        if (
            cells.agg(F.sum("blur")).first()[0] or 0
        ) <= _MAX_QUANTIZATION_ERROR * inertia:
            break
    exploded = F.posexplode(F.lit(centroids).cast("array<array<double>>")).alias(
        "segment", "centre"
    )
    columns = (
        F.col("centre")[index].alias(name) for index, name in enumerate(SHARE_COLUMNS)
    )
    return (
        shares.sparkSession.range(1, numPartitions=1)
        .select(exploded)
        .select("segment", *columns)
    )


def _aggregate_grid_cells(shares: DataFrame, resolution: float) -> DataFrame:
    """Compute the client count, mean shares and inertia (``blur``) of each non-empty grid cell."""
    cell_keys = [
        F.rint(F.col(name) * resolution).alias(f"{name}_cell") for name in SHARE_COLUMNS
    ]
    return shares.groupBy(*cell_keys).agg(
        F.count("*").alias("clients"),
        (F.count("*") * sum(map(F.var_pop, SHARE_COLUMNS))).alias("blur"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    )


def _with_nearest_centroid(cells: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Add the ``nearest`` centroid and squared ``distance`` to each cell, once per run (``start``)."""
    runs_array = F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    distances = []
    for segment in range(NUM_SEGMENTS):
        diffs = (
            f"({name} - get(centres, {segment})[{i}])"
            for i, name in enumerate(SHARE_COLUMNS)
        )
        distances.append(" + ".join(f"{diff} * {diff}" for diff in diffs))
    return (
        cells.select("*", F.posexplode(runs_array).alias("start", "centres"))
        .selectExpr("*", f"array({', '.join(distances)}) AS distances")
        .withColumn("distance", F.array_min("distances"))
        .withColumn("nearest", F.array_position("distances", F.col("distance")))
    )


def _init_centroids(cells: DataFrame) -> list[Centroids]:
    """Seed each run with weighted k-means++, sampling cells by smallest exponential key (``wait``)."""
    runs: list[Centroids] = [[] for _ in range(_NUM_INITS)]
    weight = F.col("clients") * F.coalesce("distance", F.lit(1.0))
    for draw in range(NUM_SEGMENTS):
        cell_hash = F.xxhash64(
            F.lit(draw), "start", *(f"{name}_cell" for name in SHARE_COLUMNS)
        )
        sample_key = -F.ln((F.pmod(cell_hash, F.lit(2**52)) + 1) / 2**52) / weight
        eligible = (
            _with_nearest_centroid(cells, runs)
            .where(weight > 0)
            .withColumn("wait", sample_key)
        )
        sampled = eligible.groupBy("start").agg(
            *(F.min_by(name, "wait") for name in SHARE_COLUMNS)
        )
        for run_id, *centroid in sampled.collect():
            runs[run_id].append(centroid)
    return runs


def _run_lloyd_iterations(
    cells: DataFrame, runs: list[Centroids]
) -> tuple[float, Centroids]:
    """Run Lloyd's algorithm to convergence and return the best run's inertia and centroids."""
    weight = F.col("clients")
    best_inertia = float("inf")
    means = [F.sum(weight * F.col(name)) / F.sum(weight) for name in SHARE_COLUMNS]
    while True:
        clusters = _with_nearest_centroid(cells, runs).groupBy("start", "nearest")
        cluster_stats = clusters.agg(
            F.sum(weight * F.col("distance")), *means
        ).collect()
        runs, inertia = [[] for _ in runs], Counter()
        for run_id, _, cluster_inertia, *centroid in sorted(cluster_stats):
            runs[run_id].append(centroid)
            inertia[run_id] += cluster_inertia
        best_run = min(
            range(len(runs)), key=lambda run_id: (-len(runs[run_id]), inertia[run_id])
        )
        if inertia[best_run] >= (1 - _CONVERGENCE_TOLERANCE) * best_inertia:
            return inertia[best_run], sorted(runs[best_run])
        best_inertia = inertia[best_run]


def with_segment(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each client to the ``segment`` with the nearest centroid."""
    segment_distances = [
        F.struct(
            sum((F.col(name) - centroid[name]) ** 2 for name in SHARE_COLUMNS).alias(
                "distance"
            ),
            F.lit(centroid.segment).alias("segment"),
        )
        for centroid in centroids.take(NUM_SEGMENTS)
    ]
    nearest = F.array_min(
        F.array(*segment_distances).cast("array<struct<distance:double,segment:int>>")
    )
    return shares.withColumn("segment", nearest["segment"])
