"""Optional pre-staging steps: text length validation and epoch timestamp normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.columns import exceeds_max_length
from starboard.functions.dates import normalize_epoch_seconds
from starboard.model import FACTS, STAGING_TABLE, TEXT_LIMITS
from starboard.session import run_concurrently
from starboard.storage.table import Batch
from starboard.storage.warehouse import Warehouse


def normalize_epoch_columns(staged: DataFrame) -> DataFrame:
    """Convert epoch values exported in sub-second units to seconds. Otherwise their facts would have no date."""
    return staged.withColumns(
        {
            fact.staged_epoch: normalize_epoch_seconds(F.col(fact.staged_epoch))
            for fact in FACTS
        }
    )


def split_by_length_limits(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows within all text length limits, and the rejected rows with their ``offending_columns``."""
    exceeds_limit = {column: exceeds_max_length(column) for column in TEXT_LIMITS}
    offending = F.array_compact(
        F.array(
            *(F.when(condition, column) for column, condition in exceeds_limit.items())
        )
    )
    is_rejected = F.greatest(*exceeds_limit.values())
    return staged.filter(~is_rejected), staged.filter(is_rejected).withColumn(
        "offending_columns", offending
    )


def stage_validated(
    warehouse: Warehouse,
    df: DataFrame,
    staging_table: str = STAGING_TABLE,
    quarantine_table: str = "quarantined_rows",
    batch: Batch | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite staging with the rows within the length limits and quarantine the rest. Returns both as written."""
    accepted, rejected = split_by_length_limits(df)
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(staging_table).replace(accepted, batch),
        lambda: warehouse.table(quarantine_table).append(rejected, batch),
    )
