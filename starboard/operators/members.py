"""Find the members that are missing from a dimension table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.columns import all_not_null, alias_expressions
from starboard.model import PLACEHOLDER, Dimension
from starboard.operators.grouping import union_all
from starboard.operators.lookup import prefilter_by_keys


def get_referenced_members(
    staged: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the stored members that staged rows reference (null-safe), with duplicates and rare false positives."""
    staged_keys = staged.selectExpr(
        *alias_expressions(dimension.staged, dimension.natural_key)
    )
    return prefilter_by_keys(stored, staged_keys, may_shuffle=True).select(
        dimension.key, *dimension.natural_key
    )


def find_new_members(
    staged: DataFrame,
    stored: DataFrame,
    dimension: Dimension,
    null_safe: bool = False,
    few_duplicates: bool = False,
    is_narrowed: bool = False,
) -> DataFrame:
    """Return the natural keys to append, each with the ``load_id`` that introduces it.

    All loads are processed in one pass, with the same result as processing them sequentially in name order: a key
    without nulls belongs to the first load that contains it, while a key with a null never matches, so every
    load that contains it inserts it again. With ``null_safe``, nulls compare equal and no key is inserted twice.

    Staged and stored keys are compared in one aggregation rather than a join, so hot keys cause no skew.
    Finding the first load requires a sort, so staged rows are first deduplicated with a hash aggregation.
    ``few_duplicates`` skips that shuffle when keys rarely repeat within a load, and ``is_narrowed`` indicates that
    ``stored`` is already the output of ``get_referenced_members``. Both options affect only performance.
    """
    keys = dimension.natural_key
    staged_keys = staged.selectExpr(
        *alias_expressions(dimension.staged, keys), "load_id", "false AS is_stored"
    )
    referenced = (
        stored
        if is_narrowed
        else prefilter_by_keys(stored, staged_keys.selectExpr(*keys))
    )
    stored_keys = referenced.selectExpr(*keys, "true AS is_stored")
    null_key_grouping = (
        [] if null_safe else [F.when(~all_not_null(keys), F.col("load_id"))]
    )
    return (
        union_all(
            [staged_keys if few_duplicates else staged_keys.distinct(), stored_keys]
        )
        .groupBy(*keys, *null_key_grouping)
        .agg(
            F.expr("min(load_id) AS load_id"), F.expr("bool_or(is_stored) AS is_stored")
        )
        .filter("NOT is_stored")
        .selectExpr(*keys, "load_id")
    )


def drop_placeholders(
    members: Mapping[Dimension, DataFrame],
) -> dict[Dimension, DataFrame]:
    """Filter out placeholder rows, which all have a null natural key but represent different members."""
    return {
        dimension: df.filter(f"load_id IS DISTINCT FROM '{PLACEHOLDER}'")
        for dimension, df in members.items()
    }


def union_members(members: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union dimensions into one schema for a single job to check, with natural keys as ``value_1`` and ``value_2``."""
    return union_all(
        df.withColumn("is_complete", all_not_null(dimension.natural_key)).selectExpr(
            f"'{dimension.name}' AS dim_table",
            f"{dimension.key} AS member_key",
            *(
                f"{expr} AS value_{position}"
                for position, expr in zip(
                    (1, 2), (*dimension.natural_key, "string(NULL)")
                )
            ),
            "insert_date",
            "is_complete",
        )
        for dimension, df in members.items()
    )
