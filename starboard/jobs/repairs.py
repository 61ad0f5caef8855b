"""Repair jobs for a star schema left inconsistent by concurrent, repeated or interrupted loads, or deleted members.

Only files that contain affected rows are rewritten, so a repair with nothing to fix writes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import timestamp_ntz_literal
from starboard.jobs.star import delete_loads
from starboard.model import DIMENSIONS, FACTS, PLACEHOLDER, Dimension, Fact
from starboard.operators.copies import find_duplicates
from starboard.operators.facts import count_member_usage, stack_member_keys
from starboard.operators.grouping import count_by_key, union_all
from starboard.operators.lookup import Lookup, lookup_all, prefilter_by_keys
from starboard.operators.members import union_members, drop_placeholders
from starboard.session import map_concurrently
from starboard.storage.scratch import materialize
from starboard.storage.table import Table
from starboard.storage.warehouse import Warehouse


def merge_members(warehouse: Warehouse) -> DataFrame:
    """Deduplicate dimension members by natural key, keeping the one with the lowest surrogate key.

    Facts are repointed before any member is deleted, so an interrupted run leaves no orphaned foreign keys.
    Returns ``dim_table``, ``removed_key``, ``kept_key`` and ``facts_repointed``.
    """
    members = union_members(drop_placeholders(warehouse.members()))
    duplicates = find_duplicates(
        members, ["dim_table", "value_1", "value_2"], "member_key"
    )
    key_mapping = materialize(
        duplicates.selectExpr("dim_table", "member_key", "original AS kept_key")
    )
    fact_keys = stack_member_keys(warehouse.facts())

    def get_key_mapping(dimension: Dimension) -> DataFrame:
        df = key_mapping.filter(F.col("dim_table") == dimension.name)
        return df.selectExpr(
            f"member_key AS {dimension.key}", f"kept_key AS kept_{dimension.key}"
        )

    def update_foreign_keys(fact: Fact) -> None:
        lookups = [
            Lookup(get_key_mapping(dimension), [dimension.key])
            for dimension in fact.dimensions
        ]
        kept_columns = {
            dimension.key: f"kept_{dimension.key}" for dimension in fact.dimensions
        }
        updated_keys = {
            key: F.coalesce(kept_key, key) for key, kept_key in kept_columns.items()
        }
        warehouse.table(fact).rewrite(
            where=lambda df: lookup_all(df, lookups).dropna(
                "all", subset=list(kept_columns.values())
            ),
            change=lambda df: lookup_all(df, lookups)
            .withColumns(updated_keys)
            .drop(*kept_columns.values()),
        )

    def delete_duplicates(dimension: Dimension) -> None:
        _delete_by_keys(warehouse.table(dimension), get_key_mapping(dimension))

    map_concurrently(warehouse.spark, FACTS, update_foreign_keys)
    map_concurrently(warehouse.spark, DIMENSIONS, delete_duplicates)

    counts = (
        prefilter_by_keys(fact_keys, key_mapping.select("dim_table", "member_key"))
        .groupBy("dim_table", "member_key")
        .count()
    )
    return key_mapping.join(counts, ["dim_table", "member_key"], "left").selectExpr(
        "dim_table",
        "member_key AS removed_key",
        "kept_key",
        "coalesce(count, 0) AS facts_repointed",
    )


def remove_reloaded_facts(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts by load, keys and measure, keeping the first one stored.

    Returns ``fact_table``, ``removed_id``, ``kept_id`` and ``load_id``.
    """

    def deduplicate(fact: Fact) -> DataFrame:
        table = warehouse.table(fact)
        duplicates = find_duplicates(
            table.read().drop("insert_date"), ["load_id", *fact.grain], fact.key
        )
        removed = materialize(duplicates.select(fact.key, "original", "load_id"))
        _delete_by_keys(table, removed)
        return removed.selectExpr(
            f"'{fact.name}' AS fact_table",
            f"{fact.key} AS removed_id",
            "original AS kept_id",
            "load_id",
        )

    return union_all(map_concurrently(warehouse.spark, FACTS, deduplicate).values())


def remove_unfinished_loads(warehouse: Warehouse) -> DataFrame:
    """Delete the facts of loads that wrote to only one fact table, so that their files can be reloaded.

    Returns ``fact_table``, ``load_id`` and ``rows_removed``. Raises ``RuntimeError`` if an interrupted run can still
    be resumed, because resuming it would not restore the deleted facts.
    """
    tables = {fact: warehouse.table(fact) for fact in FACTS}
    for job in {job for table in tables.values() for job in table.version.last_batches}:
        if len({table.next_batch(job) for table in tables.values()}) > 1:
            raise RuntimeError(
                f"{job} stopped between the fact tables; run it again to finish it"
            )

    counts = count_by_key(
        "load_id", {fact.name: table.read() for fact, table in tables.items()}
    )
    partial_loads = counts.filter(F.least(*(fact.name for fact in FACTS)) == 0)
    removed = materialize(
        partial_loads.unpivot("load_id", None, "fact_table", "rows_removed").filter(
            "rows_removed > 0"
        )
    )
    map_concurrently(
        warehouse.spark, FACTS, lambda fact: delete_loads(tables[fact], removed)
    )
    return removed.select("fact_table", "load_id", "rows_removed")


def add_placeholder_members(warehouse: Warehouse, insert_date: datetime) -> DataFrame:
    """Insert a member for each orphaned foreign key, flagged as a placeholder and with a null natural key.

    This prevents inner joins from dropping facts and later loads from reusing the key, without changing any report.
    Returns ``dim_table``, ``member_key`` and ``n_facts``.
    """
    usage = count_member_usage(warehouse.members(), warehouse.facts())
    orphaned_keys = materialize(
        usage.filter(F.isnull("is_complete")).select(
            "dim_table", "member_key", "n_facts"
        )
    )

    def append_placeholders(dimension: Dimension) -> None:
        placeholders = orphaned_keys.filter(
            F.col("dim_table") == dimension.name
        ).select(
            F.col("member_key").alias(dimension.key),
            *(
                F.lit(None).cast("string").alias(column)
                for column in dimension.natural_key
            ),
            timestamp_ntz_literal(insert_date).alias("insert_date"),
            F.lit(PLACEHOLDER).alias("load_id"),
        )
        if not placeholders.isEmpty():
            warehouse.table(dimension).append(placeholders)

    map_concurrently(warehouse.spark, DIMENSIONS, append_placeholders)
    return orphaned_keys


def _delete_by_keys(table: Table, keys: DataFrame) -> None:
    """Delete rows whose surrogate key is in ``keys``. Surrogate keys are unique, so the joins cannot be skewed."""
    table.rewrite(
        where=lambda df: df.join(keys, table.key, "left_semi"),
        change=lambda df: df.join(keys, table.key, "left_anti"),
    )
