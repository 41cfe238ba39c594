"""Minimum-variance allocation of each request's investment amount across its buy candidates.

With centred return vectors, portfolio variance is the squared norm of their weighted sum. The
minimum-norm problem is solved once per shortlist over a bounded working set. Larger shortlists use
column generation: a join finds the buys that would further reduce the variance, they replace
zero-weight buys in the working set, and this repeats until no such buys remain.
"""

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join, top_n_per_key, semi_join, anti_join
from foliomill.distributed.tiles import repartition_by_keys
from foliomill.distributed.vectors import dot, squared_norm, weighted_sums
from foliomill.functions.linear_algebra import (
    ABSOLUTE_GAP,
    RELATIVE_GAP,
    solve_min_norm_weights,
)
from foliomill.functions.numbers import zero_if_null
from foliomill.functions.rules import is_buy
from foliomill.operators.correlation import compute_centred_returns
from foliomill.operators.triage import SHORTLIST_KEY
from foliomill.storage.workspace import materialize

WORKING_SET_SIZE = 256

_BUY_KEY = [*SHORTLIST_KEY, "ticker"]
# An entering buy's gap must exceed this multiple of the solver tolerance, to guarantee progress.
_ENTRY_MARGIN = 10


def compute_min_variance_allocation(
    served: DataFrame,
    candidates: DataFrame,
    prices: DataFrame,
    working_set_size: int = WORKING_SET_SIZE,
) -> DataFrame:
    """Compute each request's ``weight`` and ``allocated`` amount per buy with enough price history."""
    vectors, num_days = compute_centred_returns(prices)
    requested = semi_join(
        candidates.where(is_buy()).select(*_BUY_KEY), served, SHORTLIST_KEY
    ).distinct()
    buys = materialize(
        skew_join(requested, vectors.select("ticker", "variance"), "ticker")
    )
    weights = _optimize_min_variance_weights(
        buys, vectors.select("ticker", "vector"), num_days, working_set_size
    )
    weight = zero_if_null("weight")
    return skew_join(
        served, buys.join(weights, _BUY_KEY, "left"), SHORTLIST_KEY
    ).select(
        "request_id",
        "ticker",
        "client_id",
        weight.alias("weight"),
        (F.col("amount") * weight).alias("allocated"),
    )


def _optimize_min_variance_weights(
    buys: DataFrame, vectors: DataFrame, num_days: int, working_set_size: int
) -> DataFrame:
    """Return the buys with a positive ``weight`` in each shortlist's minimum-variance portfolio.

    A shortlist is re-solved only while its variance keeps decreasing, which guarantees termination.
    """
    initial = top_n_per_key(
        buys, SHORTLIST_KEY, ["variance", "ticker"], working_set_size
    ).select(*_BUY_KEY)
    weights = _solve_working_set(initial, vectors, num_days)
    oversized = (
        buys.groupBy(*SHORTLIST_KEY).count().where(F.col("count") > working_set_size)
    )
    pending = oversized.select(*SHORTLIST_KEY, F.lit(math.inf).alias("to_beat"))
    converged = []
    while not pending.isEmpty():
        weights = materialize(weights)
        inactive = semi_join(buys, pending, SHORTLIST_KEY).join(
            weights, _BUY_KEY, "left_anti"
        )
        portfolios = _compute_portfolio_returns(
            semi_join(weights, pending, SHORTLIST_KEY), vectors, num_days
        )
        improved = portfolios.join(pending, SHORTLIST_KEY).where(
            "mix_variance < to_beat"
        )
        entering = materialize(
            _find_variance_reducing_buys(inactive, improved, vectors, working_set_size)
        )
        pending = entering.groupBy(*SHORTLIST_KEY).agg(
            F.min("mix_variance").alias("to_beat")
        )
        converged.append(anti_join(weights, entering, SHORTLIST_KEY))
        active = semi_join(weights, entering, SHORTLIST_KEY).select(*_BUY_KEY)
        weights = _solve_working_set(
            active.union(entering.select(*_BUY_KEY)), vectors, num_days
        )
    return reduce(DataFrame.union, converged, weights)


def _solve_working_set(
    working_set: DataFrame, vectors: DataFrame, num_days: int
) -> DataFrame:
    @F.pandas_udf("array<double>")
    def min_norm_weights_udf(matrices: pd.Series) -> pd.Series:
        return pd.Series(
            [solve_min_norm_weights(flat.reshape(-1, num_days)) for flat in matrices]
        )

    members = F.sort_array(F.collect_list(F.struct("ticker", "vector"))).alias(
        "members"
    )
    buy_vectors = repartition_by_keys(
        skew_join(working_set, vectors, "ticker"), *SHORTLIST_KEY
    )
    solver_inputs = buy_vectors.groupBy(*SHORTLIST_KEY).agg(members)
    weights = min_norm_weights_udf(F.flatten("members.vector")).alias("weight")
    solved = solver_inputs.select(*SHORTLIST_KEY, "members.ticker", weights)
    return solved.select(
        *SHORTLIST_KEY, F.inline(F.arrays_zip("ticker", "weight"))
    ).where("weight > 0")


def _compute_portfolio_returns(
    weights: DataFrame, vectors: DataFrame, num_days: int
) -> DataFrame:
    constituents = skew_join(weights, vectors, "ticker")
    portfolios = weighted_sums(
        constituents, SHORTLIST_KEY, num_days, mix=("weight", "vector")
    )
    return portfolios.withColumn("mix_variance", squared_norm("mix"))


def _find_variance_reducing_buys(
    inactive_buys: DataFrame, portfolios: DataFrame, vectors: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` buys per shortlist with the steepest reduction in portfolio variance."""
    joined = skew_join(
        skew_join(inactive_buys, vectors, "ticker"), portfolios, SHORTLIST_KEY
    )
    gap = F.col("mix_variance") - dot("mix", "vector")
    min_gap = _ENTRY_MARGIN * (RELATIVE_GAP * F.col("mix_variance") + ABSOLUTE_GAP)
    improving = joined.where(gap > min_gap).select(
        *_BUY_KEY, "mix_variance", gap.alias("gap")
    )
    return top_n_per_key(improving, SHORTLIST_KEY, [F.desc("gap"), "ticker"], n)
