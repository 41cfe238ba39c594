"""Binned range joins that match integers to intervals without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join

_BIN_COLUMN = "range_cell"


def range_join(
    df: DataFrame, ranges_df: DataFrame, point_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows to ranges on ``keys`` where ``low <= point_col < high``.

    Both sides are binned using the average range width as the bin size. This gives at most three
    bins per range on average and, for distinct points, about three comparisons per integer covered,
    however many ranges a key has. Unmatched rows are dropped. ``ranges_df`` is read twice.
    """
    non_empty_df = ranges_df.where(F.col("low") < F.col("high"))
    bin_size = (
        non_empty_df.agg(F.ceil(F.avg(F.col("high") - F.col("low")))).first()[0] or 1
    )
    bins = F.explode(F.expr(f"sequence(low div {bin_size}, (high - 1) div {bin_size})"))
    binned_df = df.withColumn(_BIN_COLUMN, F.expr(f"`{point_col}` div {bin_size}"))
    candidates_df = skew_join(
        binned_df, non_empty_df.withColumn(_BIN_COLUMN, bins), [*keys, _BIN_COLUMN]
    ).drop(_BIN_COLUMN)
    return candidates_df.where(
        (F.col("low") <= F.col(point_col)) & (F.col(point_col) < F.col("high"))
    )
