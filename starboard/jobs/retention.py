"""Retention policy enforcement for personal data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import timestamp_ntz_literal
from starboard.model import DIM_APPLICANT, FACT_APPLICANT
from starboard.operators.grouping import union_all
from starboard.operators.lookup import lookup
from starboard.storage.scratch import materialize_with_metric
from starboard.storage.warehouse import Warehouse


def erase_expired_applicants(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Delete applicants last loaded before ``cutoff``. Their facts are kept, with a null applicant key and age.

    Facts are written first, so an interrupted run leaves no orphaned foreign keys. Both tables are fully rewritten so
    that neither references a file with erased values; the old directories are left for the retention policy to delete.
    Returns ``dim_applicant_id``, ``last_loaded_at``, ``facts_cleared`` and ``ages_cleared``.
    """
    dim_table = warehouse.table(DIM_APPLICANT)
    fact_table = warehouse.table(FACT_APPLICANT)
    key = DIM_APPLICANT.key
    applicant_records = [
        dim_table.read().selectExpr(key, "insert_date", "true AS is_member"),
        fact_table.read().selectExpr(key, "insert_date", "false AS is_member", "age"),
    ]
    expired, n_expired = materialize_with_metric(
        union_all(applicant_records)
        .groupBy(key)
        .agg(
            F.max("insert_date").alias("last_loaded_at"),
            F.expr("count_if(NOT is_member) AS facts_cleared"),
            F.count("age").alias("ages_cleared"),
            F.bool_or("is_member").alias("is_stored"),
        )
        .filter(
            F.col("is_stored")
            & (F.col("last_loaded_at") < timestamp_ntz_literal(cutoff))
        )
        .drop("is_stored"),
        F.count("*"),
    )
    if n_expired:
        flagged_facts = lookup(
            fact_table.read(), expired.selectExpr(key, "true AS is_expired"), [key]
        )
        masked_columns = {
            column: F.when(F.isnull("is_expired"), F.col(column))
            for column in (key, "age")
        }
        fact_table.replace(flagged_facts.withColumns(masked_columns).drop("is_expired"))
        dim_table.replace(dim_table.read().join(expired, key, "left_anti"))
    return expired
