"""Aggregation helpers that use partial (map-side) aggregation to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_by_key(key: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``key`` value, with a row count column for each named DataFrame."""
    tagged = union_all(
        df.select(key, F.lit(True).alias(name)) for name, df in dfs.items()
    )
    return tagged.groupBy(key).agg(*(F.count(name).alias(name) for name in dfs))


def rollup_with_depth(
    df: DataFrame, levels: Sequence[str], *counts: Column
) -> DataFrame:
    """Roll up counts with a leading ``depth`` column, which distinguishes subtotals from null grouping values.

    ``depth`` is the number of levels grouped by. Unlike Spark's rollup, empty input still yields a grand total of 0.
    """
    totals = df.rollup(*levels).agg(_rollup_depth(levels).alias("depth"), *counts)
    names = totals.columns[-len(counts) :]
    zeros = df.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS depth", *(f"0L AS {n}" for n in names)
    )
    return (
        union_all([totals, zeros])
        .groupBy("depth", *levels)
        .agg(*(F.sum(n).alias(n) for n in names))
    )


def rollup_distinct_counts(
    df: DataFrame, levels: Sequence[str], total: str, distinct: Mapping[str, str]
) -> DataFrame:
    """Run ``rollup_with_depth`` with the row count as ``total``, followed by distinct counts of non-null values.

    ``distinct`` maps each output name to its input column. These columns must have the same type.

    Spark's built-in distinct rollup replicates every value once per depth. Here a value is stored once per leaf group
    that contains it, and is counted only for the first such group within each subtotal. Its window partition
    therefore never has more rows than the result, however frequent the value is.
    """
    value_counts = (
        df.unpivot(
            list(levels),
            [F.col(column).alias(name) for name, column in distinct.items()],
            "_count",
            "_value",
        )
        .groupBy("_count", "_value", *levels)
        .agg(F.count("*").alias("_rows"))
    )
    # A value counts as new from the first depth at which its group differs from its previous group.
    window = Window.partitionBy("_value", "_count").orderBy(*levels)
    first_new_depth = F.when(F.row_number().over(window) == 1, 0)
    for depth, level in enumerate(levels[:-1], start=1):
        first_new_depth = first_new_depth.when(
            ~F.col(level).eqNullSafe(F.lag(level).over(window)), depth
        )
    group_counts = (
        value_counts.withColumn("_new_from", first_new_depth.otherwise(len(levels)))
        .groupBy("_count", "_new_from", *levels)
        .agg(F.sum("_rows").alias("_rows"), F.count("_value").alias("_values"))
    )

    def sum_metric(name: str, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_count") == name, amount)), F.lit(0))

    def count_distinct(name: str) -> Column:
        counts_by_depth = (
            F.when(
                _rollup_depth(levels) == depth,
                sum_metric(name, F.when(F.col("_new_from") <= depth, F.col("_values"))),
            )
            for depth in range(len(levels) + 1)
        )
        return F.coalesce(*counts_by_depth).alias(name)

    # Each column's value counts cover every input row, so any one column gives the total.
    n_rows = sum_metric(next(iter(distinct)), F.col("_rows")).alias(total)
    return rollup_with_depth(
        group_counts, levels, n_rows, *map(count_distinct, distinct)
    )


def last_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return ``value_columns`` from the last row of each group. ``order_by`` must be unique within a group.

    Unlike a ranking window, this shuffles at most one row per group per task.
    """
    if len(order_by) == 1:
        last_values = [
            F.max_by(column, order_by[0]).alias(column) for column in value_columns
        ]
        return df.groupBy(*group_by).agg(*last_values, *aggregates)
    last_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    grouped = df.groupBy(*group_by).agg(last_row, *aggregates)
    return grouped.select(
        [("_last.*" if column == "_last" else column) for column in grouped.columns]
    )


def _rollup_depth(levels: Sequence[str]) -> Column:
    return len(levels) - F.bit_count(F.grouping_id())
