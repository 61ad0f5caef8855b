"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.dates import date_from_key, is_in_calendar_range, is_date_key
from starboard.jobs.calendar import open_with_standard_calendar
from starboard.model import (
    DIM_COMPANY,
    DIMENSIONS,
    FACT_APPLICANT,
    STAGING_TABLE,
    Dimension,
)
from starboard.operators.facts import with_member_names
from starboard.operators.grouping import rollup_with_depth
from starboard.plans.rehearsal import working_copy
from starboard.storage.warehouse import Warehouse

# 2**14 HyperLogLog buckets: about 8 KB per sketch, with a standard error under 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters per potential hot key, a hot key's count is overestimated by less than 4%.
COUNTERS_PER_HOT_KEY = 100


def approx_applicant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicants per sector and year, per sector and overall.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. One sketch is stored per sector
    and year, and all rollup levels are derived from that small table.
    """
    warehouse = working_copy(spark, data_dir)
    date_key = F.col("application_date_id")
    facts = (
        warehouse.read(FACT_APPLICANT)
        .filter(F.isnotnull("dim_applicant_id") & is_date_key(date_key))
        .select(
            FACT_APPLICANT.key,
            "dim_company_id",
            "dim_applicant_id",
            F.year(date_from_key(date_key)).alias("year"),
        )
    )
    sketches = (
        with_member_names(facts, warehouse.members([DIM_COMPANY]))
        .groupBy("company_sector", "year")
        .agg(
            F.count("*").alias("n_facts"),
            F.hll_sketch_agg("dim_applicant_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return rollup_with_depth(
        warehouse.table("applicant_sketches").replace(sketches),
        ["company_sector", "year"],
        F.sum("n_facts").alias("n_facts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_applicants"),
    )


def approx_apply_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize seconds from publication to application per sector: exact min and max, and approximate quantiles."""
    published_at = F.col("adverts_publicationdatetime")
    applied_at = F.col("applicants_applicationdate")
    return (
        open_with_standard_calendar(spark, data_dir)
        .read(STAGING_TABLE)
        .filter(is_in_calendar_range(published_at) & is_in_calendar_range(applied_at))
        .select("sector", (applied_at - published_at).alias("delay"))
        .groupBy("sector")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the natural keys that appear in at least ``min_share`` of the staged rows, in a single scan.

    Each dimension uses a fixed number of counters, so the shuffled state does not grow with the data. Counts may
    be slightly overestimated but are never underestimated, so no hot key is missed.
    """
    max_hot_keys = math.ceil(1 / min_share)

    def build_top_k_agg(dimension: Dimension) -> Column:
        # The sketch takes a single string. Prefix the key with its first part's length so it can be split later.
        encoded_key = F.concat(
            F.length(dimension.staged[0]).cast("string"), F.lit(":"), *dimension.staged
        )
        size_args = F.lit(2 * max_hot_keys), F.lit(COUNTERS_PER_HOT_KEY * max_hot_keys)
        return F.call_function("approx_top_k", encoded_key, *size_args).alias(
            dimension.name
        )

    has_composite_key = F.col("dim_table").isin(
        [dimension.name for dimension in DIMENSIONS if len(dimension.staged) > 1]
    )
    return (
        Warehouse(spark, data_dir)
        .read(STAGING_TABLE)
        .agg(F.count("*").alias("total_rows"), *map(build_top_k_agg, DIMENSIONS))
        .unpivot("total_rows", None, "dim_table", "found")
        .select(
            "dim_table", "total_rows", F.inline("found").alias("key", "approx_rows")
        )
        .filter(
            F.isnotnull("key")
            & (F.col("approx_rows") / F.col("total_rows") >= min_share)
        )
        .selectExpr(
            "*",
            "int(split(key, ':', 2)[0]) AS length",
            "split(key, ':', 2)[1] AS parts",
        )
        .select(
            "dim_table",
            F.left("parts", "length").alias("value_1"),
            F.when(has_composite_key, F.substr("parts", F.col("length") + 1)).alias(
                "value_2"
            ),
            "approx_rows",
            "total_rows",
        )
    )
