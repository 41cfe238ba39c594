"""Skew-resistant equi-joins, plus per-key deduplication and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Keys = str | Sequence[str]

_SPARE_KEY = "spare_join_key"


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def drop_null_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(
        " AND ".join(f"`{key}` IS NOT NULL" for key in _normalize_keys(keys))
    )


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti join that splits hot keys across tasks.

    Spark broadcasts a side if it is small enough. Otherwise adaptive query execution splits skewed
    partitions, but only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. An upstream aggregation or downstream operation on the same key
    breaks that condition and leaves the hot key in one task. Adding a dummy join key, dropped
    afterwards, gives the join its own partitioning. The real keys remain plain columns, so
    predicates on them are still pushed down to both scans.

    Only inner joins are split on both sides. For other join types, put the skewed side on the left.
    """
    keys = _normalize_keys(on)
    if how in ("inner", "left_semi"):
        left_df = drop_null_keys(left_df, keys)
    # Always 0, but not a literal, which the optimizer would remove from the join keys.
    dummy_key = F.expr(f"size(array_repeat(`{keys[0]}`, 0)) AS {_SPARE_KEY}")
    left_df = left_df.select("*", dummy_key)
    right_df = drop_null_keys(right_df, keys).select("*", dummy_key)
    return left_df.join(right_df, [*keys, _SPARE_KEY], how).drop(_SPARE_KEY)


def semi_join(left_df: DataFrame, right_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key exists in ``right_df``."""
    matched_df = skew_join(
        left_df, right_df.select(*_normalize_keys(on)).distinct(), on, "left_semi"
    )
    return matched_df.select(*left_df.columns)


def anti_join(left_df: DataFrame, right_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key is null or does not exist in ``right_df``."""
    unmatched_df = skew_join(
        left_df, right_df.select(*_normalize_keys(on)).distinct(), on, "left_anti"
    )
    return unmatched_df.select(*left_df.columns)


def flag_matches(
    left_df: DataFrame, right_df: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's join key exists in ``right_df``."""
    right_keys_df = (
        right_df.select(*_normalize_keys(on))
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return skew_join(left_df, right_keys_df, on, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the lowest ``seq`` for each non-null key.

    Each column is aggregated separately so that unused columns can be pruned.
    """
    agg_exprs = [
        F.min_by(name, "seq").alias(name) for name in df.columns if name != key
    ]
    return drop_null_keys(df, key).groupBy(key).agg(*agg_exprs)


def min_row_per_key(df: DataFrame, keys: Keys, order_cols: list[str]) -> DataFrame:
    """Return the first row per key, sorted by ``order_cols`` with nulls first."""
    return _select_row_per_key(
        df,
        _normalize_keys(keys),
        F.min(_build_sort_struct(df, _normalize_keys(keys), order_cols)),
    )


def max_row_per_key(df: DataFrame, keys: Keys, order_cols: list[str]) -> DataFrame:
    """Return the last row per key, sorted by ``order_cols`` with nulls first."""
    return _select_row_per_key(
        df,
        _normalize_keys(keys),
        F.max(_build_sort_struct(df, _normalize_keys(keys), order_cols)),
    )


def _build_sort_struct(df: DataFrame, keys: list[str], order_cols: list[str]) -> Column:
    return F.struct(
        *order_cols, *(name for name in df.columns if name not in keys + order_cols)
    )


def _select_row_per_key(df: DataFrame, keys: list[str], agg_expr: Column) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(agg_expr.alias("chosen"))
    return aggregated_df.select(*keys, "chosen.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Keys,
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1.

    For limits up to 1,000, Spark applies the limit in each task before the shuffle, so few rows
    are shuffled even for a hot key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_normalize_keys(keys)).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
