"""As-of join at daily granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.functions.dates import is_date_key
from starboard.operators.grouping import union_all
from starboard.operators.lookup import lookup


def join_as_of(df: DataFrame, states: DataFrame, key: str, date_key: str) -> DataFrame:
    """Add to each row the value columns of the latest state for its ``key`` on or before its ``date_key``.

    ``states`` must have at most one row per key and date. Rows with no key, date or matching state get nulls.

    Joining on the key alone would pair every row with every state. Instead, the latest state is computed once per
    distinct key and date, in a window bounded by the calendar size, and then joined back to the rows.
    """
    value_cols = [column for column in states.columns if column not in (key, date_key)]
    has_valid_keys = F.isnotnull(key) & is_date_key(F.col(date_key))
    timeline = (
        union_all(
            [
                df.filter(has_valid_keys).select(
                    key, date_key, F.lit(True).alias("_asked")
                ),
                states.filter(has_valid_keys).withColumn("_changed", F.lit(True)),
            ]
        )
        .groupBy(key, date_key)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("_asked", "_changed", *value_cols)
            )
        )
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_state = F.last(
        F.when(F.col("_changed"), F.struct(*value_cols)), ignorenulls=True
    ).over(window)
    as_of_states = timeline.withColumn("_state", latest_state).filter(
        F.col("_asked") & F.isnotnull("_state")
    )
    return lookup(df, as_of_states.select(key, date_key, "_state.*"), [key, date_key])
