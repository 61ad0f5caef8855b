"""Tables derived from the star schema: current-state tables, incremental summaries and exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import timestamp_ntz_literal
from starboard.jobs.calendar import get_custom_calendar
from starboard.model import FACT_APPLICANT
from starboard.operators.calendar import with_fulldate
from starboard.operators.facts import with_member_names
from starboard.operators.lookup import lookup
from starboard.storage.scratch import materialize, materialize_with_metric
from starboard.storage.table import Table
from starboard.storage.warehouse import Warehouse

SUMMARY_GROUP_COLUMNS = ("dim_company_id", "application_date_id")

# Merges an existing summary row with the aggregates of its new facts.
_SUMMARY_MERGE_EXPR = """struct(
    old.n_facts + new.n_facts AS n_facts,
    old.n_aged + new.n_aged AS n_aged,
    coalesce(old.age_sum + new.age_sum, old.age_sum, new.age_sum) AS age_sum,
    greatest(old.last_insert_date, new.last_insert_date) AS last_insert_date)"""


def upsert(
    table: Table,
    source_df: DataFrame,
    key_columns: Sequence[str],
    merge_expr: Column | None = None,
) -> DataFrame:
    """Upsert ``source_df`` into ``table``. Source values, including nulls, overwrite those of matching rows.

    Both must be unique on ``key_columns``, which are compared with null-safe equality. ``merge_expr`` optionally
    computes the updated row from the ``old`` and ``new`` structs of non-key columns. Only files containing changed
    rows are rewritten, and rows are sorted by key so that updates to nearby keys touch few files.

    Returns the resulting table with an ``outcome`` for each row: ``inserted``, ``updated``, ``unchanged``
    (matched with no change) or ``kept`` (not in the source).
    """
    if table.is_new:
        return _initial_load(table, source_df, key_columns)
    value_struct = F.struct(
        *(column for column in source_df.columns if column not in key_columns)
    )
    key_struct = F.struct(*key_columns).alias("_key")
    incoming_df = source_df.select(key_struct, value_struct.alias("new"))
    existing_df = table.read().select(key_struct, value_struct.alias("old"))
    merged_row = (
        F.col("new")
        if merge_expr is None
        else F.when(F.isnull("old"), F.col("new")).otherwise(merge_expr)
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.equal_null("old", merged_row), "unchanged")
        .otherwise("updated")
    )
    changes_df, outcomes = materialize_with_metric(
        lookup(incoming_df, existing_df, ["_key"]).select(
            "_key", merged_row.alias("row"), outcome.alias("outcome")
        ),
        F.collect_set("outcome"),
    )

    def join_updated_keys(df: DataFrame, how: str) -> DataFrame:
        updated_keys_df = changes_df.filter("outcome = 'updated'").select("_key")
        return lookup(df.select("*", key_struct), updated_keys_df, ["_key"], how).drop(
            "_key"
        )

    with table.one_step():
        if "updated" in outcomes:
            table.rewrite(
                where=lambda df: join_updated_keys(df, "left_semi"),
                change=lambda df: join_updated_keys(df, "left_anti").orderBy(
                    *key_columns
                ),
            )
        if {"inserted", "updated"} & set(outcomes):
            table.append(
                changes_df.filter("outcome != 'unchanged'")
                .select("_key.*", "row.*")
                .orderBy(*key_columns)
            )
    result_df = lookup(
        table.read().select("*", key_struct), changes_df.drop("row"), ["_key"]
    )
    return result_df.select(
        *source_df.columns, F.coalesce("outcome", F.lit("kept")).alias("outcome")
    )


def refresh_summary(
    summary: Table, applications: Table, before: datetime | None = None
) -> DataFrame:
    """Incrementally refresh the summary of application facts by company and day.

    High-water marks for the insert date and fact key are committed atomically with the aggregates, so no fact is
    double-counted. A fact is new if it exceeds either mark; both predicates are pushed down to Parquet, which skips
    old files using their statistics. The summary is sorted by day, and files for days without new facts are not
    rewritten. If a replay or repair has changed existing facts since the last refresh, the summary is fully rebuilt.

    ``outcome`` indicates whether this refresh ``inserted``, ``updated`` or ``kept`` a row. ``before`` excludes facts
    inserted at or after that time.
    """
    facts_df = applications.read()
    generation = applications.version.generation
    checkpoint = summary.version.notes.get("counted", {})
    is_incremental = (
        checkpoint.get("generation") == generation and checkpoint["key"] is not None
    )
    max_insert_date = F.max("last_insert_date")
    max_key = F.max("last_key")
    if before:
        facts_df = facts_df.filter(F.col("insert_date") < timestamp_ntz_literal(before))
    if is_incremental:
        time_watermark = F.lit(checkpoint["time"]).cast("timestamp_ntz")
        key_watermark = F.lit(checkpoint["key"])
        facts_df = facts_df.filter(
            (F.col("insert_date") > time_watermark)
            | (F.col(FACT_APPLICANT.key) > key_watermark)
        )
        max_insert_date = F.greatest(max_insert_date, time_watermark)
        max_key = F.greatest(max_key, key_watermark)
    agg_df = facts_df.groupBy(*SUMMARY_GROUP_COLUMNS).agg(
        F.count("*").alias("n_facts"),
        F.count("age").alias("n_aged"),
        F.sum("age").alias("age_sum"),
        F.max("insert_date").alias("last_insert_date"),
        F.max(FACT_APPLICANT.key).alias("last_key"),
    )
    agg_df, watermarks = materialize_with_metric(
        agg_df,
        F.struct(max_insert_date.cast("string").alias("time"), max_key.alias("key")),
    )
    agg_df = agg_df.drop("last_key")
    key_columns = SUMMARY_GROUP_COLUMNS[::-1]
    with summary.one_step():
        summary.note({"counted": {"generation": generation, **watermarks.asDict()}})
        return (
            upsert(summary, agg_df, key_columns, F.expr(_SUMMARY_MERGE_EXPR))
            if is_incremental
            else _initial_load(summary, agg_df, key_columns)
        )


def export_wide_applications(export_table: Table, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``export_table`` with all application facts and their member names, partitioned by year and month.

    Rebalancing produces a few well-sized files per partition and splits months that are too large for one task.
    """
    fact = FACT_APPLICANT
    enriched_df = with_member_names(
        warehouse.read(fact).drop("insert_date"), warehouse.members(fact.dimensions)
    )
    wide_df = (
        with_fulldate(enriched_df, fact.date_key, get_custom_calendar(warehouse))
        .select(fact.key, "load_id", *fact.labels, fact.measure, "fulldate")
        .withColumns({"year": F.year("fulldate"), "month": F.month("fulldate")})
    )
    return export_table.replace(
        wide_df.hint("rebalance", "year", "month"), partition_by=["year", "month"]
    )


def _initial_load(table: Table, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return table.replace(df.orderBy(*key_columns)).withColumn(
        "outcome", F.lit("inserted")
    )
