"""Data quality checks for staging before a load, and for the star schema's unenforced key constraints."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.columns import exceeds_max_length
from starboard.functions.dates import (
    CALENDAR_START_EPOCH,
    date_from_epoch,
    is_in_calendar_range,
)
from starboard.jobs.calendar import get_custom_calendar
from starboard.model import (
    FACT_ADVERT,
    FACTS,
    STAGED_COLUMNS,
    STAGING_TABLE,
    STAR_TABLES,
    TEXT_LIMITS,
    Fact,
)
from starboard.operators.calendar import with_fulldate
from starboard.operators.facts import count_member_usage
from starboard.operators.gaps import summarize_key_ranges
from starboard.operators.grouping import union_all
from starboard.operators.lookup import Lookup, lookup_all
from starboard.operators.members import union_members, drop_placeholders
from starboard.storage.warehouse import Warehouse


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column in one scan: null, empty and distinct counts, max length and most frequent value."""
    strings_df = (
        Warehouse(spark, data_dir)
        .read(STAGING_TABLE)
        .selectExpr(*(f"string({name})" for name in STAGED_COLUMNS))
    )
    frequencies = (
        strings_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    profiles = frequencies.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        F.expr("sum(count) FILTER (WHERE value IS NULL)").alias("n_null"),
        F.expr("sum(count) FILTER (WHERE value = '')").alias("n_empty"),
        F.count("value").alias("n_distinct"),
        F.max(F.octet_length("value")).alias("max_bytes"),
        F.expr(
            "min(struct(-count AS rank, value)) FILTER (WHERE value IS NOT NULL)"
        ).alias("top"),
    )
    return (
        _add_missing_result_rows(profiles, "column_name", list(STAGED_COLUMNS))
        .fillna(0, ["n_rows", "n_null", "n_empty", "n_distinct"])
        .selectExpr(
            "* EXCEPT (top)", "top.value AS top_value", "-top.rank AS top_count"
        )
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings that exceed their declared length, which a SQL warehouse would reject."""
    exceeds_limit = {column: exceeds_max_length(column) for column in TEXT_LIMITS}
    value_structs = [
        F.expr(
            f"struct('{column}' AS column_name, {column} AS bad_value, {limit} AS limit_bytes)"
        )
        for column, limit in TEXT_LIMITS.items()
    ]
    return (
        Warehouse(spark, data_dir)
        .read(STAGING_TABLE)
        .filter(F.greatest(*exceeds_limit.values()))
        .select("load_id", F.inline(F.array(*value_structs)))
        .withColumn("n_bytes", F.octet_length("bad_value"))
        .filter("n_bytes > limit_bytes")
        .groupBy("load_id", "column_name", "bad_value", "limit_bytes", "n_bytes")
        .agg(F.count("*").alias("n_rows"))
    )


def calendar_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged timestamps with no date key by reason: missing, in milliseconds, or before or after the calendar."""
    epoch = F.col("epoch")
    reason = (
        F.when(F.isnull(epoch), "missing")
        .when(is_in_calendar_range(epoch, ticks_per_second=1000), "milliseconds")
        .when(epoch < CALENDAR_START_EPOCH, "before")
        .otherwise("after")
    )
    return (
        Warehouse(spark, data_dir)
        .read(STAGING_TABLE)
        .unpivot(
            "load_id", [fact.staged_epoch for fact in FACTS], "column_name", "epoch"
        )
        .filter(F.isnull(epoch) | ~is_in_calendar_range(epoch))
        .groupBy("load_id", "column_name", reason.alias("reason"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(epoch).alias("min_epoch"),
            F.max(epoch).alias("max_epoch"),
        )
        .withColumn(
            "first_day",
            date_from_epoch(F.col("min_epoch"), date(1900, 1, 1), date(2199, 12, 31)),
        )
    )


def duplicate_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys. Those without nulls fan out the join, duplicating every fact loaded for them."""
    return (
        union_members(drop_placeholders(Warehouse(spark, data_dir).members()))
        .groupBy("dim_table", "value_1", "value_2")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("member_key").alias("lowest_key"),
            F.max("member_key").alias("highest_key"),
            F.bool_and("is_complete").alias("is_complete"),
        )
        .filter("n_rows > 1")
    )


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report surrogate key uniqueness, range and gaps for every table in the star schema."""
    warehouse = Warehouse(spark, data_dir)
    keys = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS key"
        )
        for table in STAR_TABLES
    )
    ranges = _add_missing_result_rows(
        summarize_key_ranges(keys, "table_name", "key"),
        "table_name",
        [t.name for t in STAR_TABLES],
    )
    return ranges.fillna(0, ["n_rows", "n_distinct", "n_gaps", "widest_gap"])


def unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls from failed lookups and orphaned keys in each foreign key column of the fact tables."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(_count_unresolved_keys(warehouse, fact) for fact in FACTS)


def unused_dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that no fact references, e.g. due to null natural keys or interrupted loads."""
    warehouse = Warehouse(spark, data_dir)
    return (
        count_member_usage(warehouse.members(), warehouse.facts())
        .filter("n_facts = 0")
        .drop("n_facts")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two fact tables per load to detect partial or repeated loads."""
    warehouse = Warehouse(spark, data_dir)
    shared_keys = ["dim_company_id", "dim_job_id", "dim_location_id"]
    facts = union_all(
        warehouse.read(fact).withColumn("is_advert", F.lit(fact == FACT_ADVERT))
        for fact in FACTS
    )
    run_counts = (
        facts.groupBy("load_id", "is_advert", "insert_date")
        .count()
        .groupBy("load_id")
        .agg(
            F.expr("sum(if(is_advert, count, 0))").alias("advert_rows"),
            F.expr("sum(if(is_advert, 0, count))").alias("applicant_rows"),
            F.count_if("is_advert").alias("advert_runs"),
            F.count_if(~F.col("is_advert")).alias("applicant_runs"),
        )
    )
    mismatches = (
        facts.groupBy("load_id", *shared_keys)
        .agg((F.bool_and("is_advert") == F.bool_or("is_advert")).alias("is_one_sided"))
        .groupBy("load_id")
        .agg(F.count_if("is_one_sided").alias("n_one_sided"))
    )
    load_status = (
        F.when(F.least("advert_runs", "applicant_runs") == 0, "unfinished")
        .when(F.greatest("advert_runs", "applicant_runs") > 1, "repeated")
        .otherwise("ok")
    )
    return run_counts.join(mismatches, "load_id").withColumn("verdict", load_status)


def _count_unresolved_keys(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Count null and orphaned foreign keys in one pass over the fact table, unpivoting only after aggregation."""
    lookups = [
        Lookup(
            dim_df.selectExpr(dimension.key, f"true AS has_{dimension.key}"),
            [dimension.key],
        )
        for dimension, dim_df in warehouse.members(fact.dimensions).items()
    ]
    joined = lookup_all(
        warehouse.read(fact).select(fact.key, "load_id", *fact.foreign_keys), lookups
    )
    counts_by_load = (
        with_fulldate(joined, fact.date_key, get_custom_calendar(warehouse))
        .withColumn(f"has_{fact.date_key}", F.isnotnull("fulldate"))
        .groupBy("load_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count(key).alias(f"filled_{key}") for key in fact.foreign_keys),
            *(
                F.count_if(f"has_{key}").alias(f"found_{key}")
                for key in fact.foreign_keys
            ),
        )
    )

    def build_totals(key: str) -> Column:
        return F.expr(f"""struct(
            '{fact.name}' AS fact_table,
            '{key}' AS key_column,
            coalesce(sum(n_rows), 0) AS n_rows,
            coalesce(sum(n_rows - filled_{key}), 0) AS n_null,
            coalesce(sum(filled_{key} - found_{key}), 0) AS n_dangling,
            count_if(found_{key} < n_rows) AS n_loads_affected
        )""")

    return counts_by_load.agg(
        F.array(*map(build_totals, fact.foreign_keys)).alias("totals")
    ).select(F.inline("totals"))


def _add_missing_result_rows(
    results: DataFrame, column: str, names: list[str]
) -> DataFrame:
    """Add a row of nulls for each name that has no result because its input was empty."""
    expected = results.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(names)).alias(column)
    )
    return expected.join(results, column, "left")
