"""The calendar dimension and conversions between dates and date keys.

If no calendar is passed, the standard calendar is assumed and its keys are computed without a join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.dates import (
    CALENDAR_DAYS,
    CALENDAR_START,
    SECONDS_PER_DAY,
    date_key,
    date_from_key,
)
from starboard.operators.lookup import lookup


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build one row per day, keyed from 1 in date order. Sunday is day 1 of the week; week numbers follow ISO 8601."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days, numPartitions=1).select(
        (F.col("id") + 1).alias("dim_date_id"),
        day.alias("fulldate"),
        F.dayofweek(day).alias("day_of_week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
    )


def with_date_key(
    df: DataFrame, epoch_col: str, key_col: str, days: DataFrame | None = None
) -> DataFrame:
    """Add ``key_col``, the UTC date key for the epoch seconds in ``epoch_col``, or null if not in the calendar."""
    if days is None:
        return df.withColumn(key_col, date_key(F.col(epoch_col)))
    date_keys = days.selectExpr(
        "bigint(unix_date(fulldate)) AS _day", f"dim_date_id AS {key_col}"
    )
    return lookup(
        df.withColumn("_day", F.floor(F.col(epoch_col) / SECONDS_PER_DAY)),
        date_keys,
        ["_day"],
    ).drop("_day")


def with_fulldate(
    df: DataFrame, key_col: str, days: DataFrame | None = None
) -> DataFrame:
    """Add the ``fulldate`` for the date key in ``key_col``, or null if the key is not in the calendar."""
    if days is None:
        return df.withColumn("fulldate", date_from_key(F.col(key_col)))
    return lookup(
        df, days.selectExpr(f"dim_date_id AS {key_col}", "fulldate"), [key_col]
    )
