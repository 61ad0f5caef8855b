"""Create and extend the calendar dimension, and check whether it matches the standard calendar."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.dates import (
    CALENDAR_START,
    date_from_key,
    is_date_key,
    timestamp_ntz_literal,
)
from starboard.model import CALENDAR_TABLE
from starboard.operators.calendar import build_calendar
from starboard.operators.keys import with_dense_keys
from starboard.storage.warehouse import Warehouse

# Table metadata key for the segments that make up the unmodified standard calendar.
_STANDARD = "standard_segments"


def create_calendar(warehouse: Warehouse, insert_date: datetime) -> None:
    """Write the standard calendar if no calendar table exists."""
    table = warehouse.table(CALENDAR_TABLE)
    if table.is_new:
        with table.one_step():
            table.append(
                build_calendar(warehouse.spark).withColumn(
                    "insert_date", timestamp_ntz_literal(insert_date)
                )
            )
            table.note({_STANDARD: table.version.segments})


def add_days(
    warehouse: Warehouse, start_date: date, end_date: date, insert_date: datetime
) -> None:
    """Append missing dates in the inclusive range, assigning keys in date order after the current maximum key."""
    create_calendar(warehouse, insert_date)
    table = warehouse.table(CALENDAR_TABLE)
    requested_df = build_calendar(
        warehouse.spark, start_date, (end_date - start_date).days + 1
    ).drop("dim_date_id")
    missing_df = requested_df.join(table.read(), "fulldate", "left_anti")
    if not missing_df.isEmpty():
        max_key = table.read().agg(F.max("dim_date_id")).first()[0] or 0
        keyed_df = with_dense_keys(
            missing_df, "dim_date_id", max_key, order=["fulldate"]
        )
        table.append(
            keyed_df.withColumn("insert_date", timestamp_ntz_literal(insert_date))
        )


def get_custom_calendar(warehouse: Warehouse) -> DataFrame | None:
    """Return the stored calendar, or None if it is missing or known to be the standard calendar."""
    table = warehouse.table(CALENDAR_TABLE)
    return (
        None
        if table.version.segments in ([], table.version.notes.get(_STANDARD))
        else table.read()
    )


def open_with_standard_calendar(spark: SparkSession, folder: str) -> Warehouse:
    """Open a warehouse for an analysis that uses date key arithmetic, which covers the standard calendar range.

    Raises ValueError if the stored calendar maps any standard date or key differently.
    """
    warehouse = Warehouse(spark, folder)
    key = F.col("dim_date_id")
    calendar_df = get_custom_calendar(warehouse)
    is_in_range = is_date_key(key) | is_date_key(
        F.datediff("fulldate", F.lit(CALENDAR_START)) + 1
    )
    if (
        calendar_df is not None
        and not calendar_df.filter(
            is_in_range & ~F.equal_null(date_from_key(key), "fulldate")
        ).isEmpty()
    ):
        raise ValueError(
            f"this analysis needs date keys that count from {CALENDAR_START}; those of {folder} do not"
        )
    return warehouse
