"""Running aggregates, row numbers and medians over groups of any size.

A window function processes an entire group in one task, so group sizes are counted first. Small
groups use a regular window. Large groups are range-partitioned by their sort order, and each
partition's results are combined with the totals of the preceding partitions.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.storage.workspace import materialize

LARGEST_WINDOW_GROUP = 250_000


class RunningAggregate(NamedTuple):
    """An aggregate spec: input column, aggregate function, merge function and initial value."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    initial: int | None


def running_sum(column: str) -> RunningAggregate:
    """Define the sum of a column over the preceding rows, or 0 if there are none."""
    return RunningAggregate(column, F.sum, operator.add, 0)


def running_max(column: str) -> RunningAggregate:
    """Define the maximum of a column over the preceding rows, or null if there are none."""
    return RunningAggregate(column, F.max, F.greatest, None)


def with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    aggregates: dict[str, RunningAggregate],
    fold_ties: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``aggregates`` over the preceding rows in each group, excluding the current row.

    Without keys, the whole table is one group. ``df`` is read more than once, so materialize it if
    it is expensive to compute. Rows that tie on ``order_cols`` always share a range partition. If
    there can be many ties, pass ``fold_ties`` to collapse them in large groups.
    """
    if not keys:
        single_group_df = df.withColumn("whole_table", F.lit(True))
        return _aggregate_over_range_partitions(
            single_group_df, ["whole_table"], order_cols, aggregates
        ).drop("whole_table")
    group_sizes_df = df.groupBy(*keys).count()
    hot_keys_df = materialize(
        group_sizes_df.where(F.col("count") > LARGEST_WINDOW_GROUP).select(*keys)
    )
    if hot_keys_df.isEmpty():
        return _aggregate_over_window(df, keys, order_cols, aggregates)
    regular_df = skew_join(df, hot_keys_df, keys, "left_anti")
    skewed_df = skew_join(df, hot_keys_df, keys, "left_semi")
    return _aggregate_over_window(regular_df, keys, order_cols, aggregates).unionByName(
        _aggregate_over_range_partitions(
            fold_ties(skewed_df) if fold_ties else skewed_df,
            keys,
            order_cols,
            aggregates,
        )
    )


def with_row_number(
    df: DataFrame, keys: list[str], order_cols: list[str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    ones_df = df.withColumn("one", F.lit(1))
    return with_running_aggregates(
        ones_df, keys, order_cols, {name: running_sum("one")}
    ).drop("one")


def median_per_key(
    df: DataFrame, keys: list[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for even-sized groups."""
    value_counts_df = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("at_level"))
    )
    group_sizes_df = value_counts_df.groupBy(*keys).agg(
        F.sum("at_level").alias("group_size")
    )
    ranked_df = with_running_aggregates(
        value_counts_df, keys, [value_col], {"below": running_sum("at_level")}
    )
    cumulative_count = F.col("below") + F.col("at_level")
    is_middle = F.col("group_size").between(2 * F.col("below"), 2 * cumulative_count)
    middle_values_df = skew_join(ranked_df, group_sizes_df, keys).where(is_middle)
    return middle_values_df.groupBy(*keys).agg(F.avg(value_col).alias(name))


def _aggregate_over_window(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: F.coalesce(
                spec.aggregate(spec.column).over(window), F.lit(spec.initial)
            )
            for name, spec in aggregates.items()
        }
    )


def _aggregate_over_range_partitions(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Range bounds are sampled. Materialize so that both uses below see the same partition IDs.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "range_no"]
    totals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(spec.aggregate(spec.column).alias(name) for name, spec in aggregates.items())
    )
    prefix_aggs = {
        f"carried_{name}": spec._replace(column=name)
        for name, spec in aggregates.items()
    }
    prefix_df = _aggregate_over_window(
        totals_df, keys, ["range_no"], prefix_aggs
    ).select(*partition_keys, *prefix_aggs)
    combined_cols = {
        name: spec.combine(
            F.coalesce(f"carried_{name}", F.lit(spec.initial)), F.col(name)
        )
        for name, spec in aggregates.items()
    }
    partial_df = _aggregate_over_window(
        partitioned_df, partition_keys, order_cols, aggregates
    )
    return (
        partial_df.join(prefix_df, partition_keys)
        .withColumns(combined_cols)
        .drop("range_no", *prefix_aggs)
    )
