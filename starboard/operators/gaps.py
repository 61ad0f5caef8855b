"""Detect gaps in integer keys without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of 64 keys are merged into blocks of 2**26 keys, then 2**46, then a single block. Each step handles at
# most 2**20 ranges per group, regardless of the key distribution.
_BLOCK_BITS = (26, 46)


def summarize_key_ranges(df: DataFrame, group: str, key: str) -> DataFrame:
    """Compute ``n_rows``, ``n_distinct``, ``lowest_key``, ``highest_key``, ``n_gaps`` and ``widest_gap`` per group.

    Keys are packed into 64-bit masks before the shuffle, which shrinks dense keys by a factor of 64.
    """
    masks = df.groupBy(group, F.shiftright(key, 6).alias("word")).agg(
        F.count("*").alias("n_rows"),
        F.expr(f"bit_or(shiftleft(1L, int({key} & 63)))").alias("mask"),
    )
    ranges = masks.selectExpr(
        group,
        "n_rows",
        "bit_count(mask) AS n_distinct",
        "shiftleft(word, 6) + (length(bin(mask)) - 1) AS highest_key",
        "trim(TRAILING '0' FROM bin(mask)) AS used",
        "highest_key - (length(used) - 1) AS lowest_key",
        "regexp_extract_all(used, '0+', 0) AS gaps",
        "array_size(gaps) AS n_gaps",
        "length(array_max(gaps)) AS widest_gap",
    )
    for bits in _BLOCK_BITS:
        ranges = _merge_ranges(ranges, group, F.shiftright("lowest_key", bits))
    return _merge_ranges(ranges, group, F.lit(0))


def _merge_ranges(ranges: DataFrame, group: str, block: Column) -> DataFrame:
    """Merge the key ranges within each block, counting the gaps between adjacent ranges."""
    window = Window.partitionBy(group, "block").orderBy("lowest_key")
    gap = F.col("lowest_key") - (F.lag("highest_key").over(window) + 1)
    return (
        ranges.withColumn("block", block)
        .withColumn("gap", gap)
        .groupBy(group, "block")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.coalesce(F.sum("n_distinct"), F.lit(0)).alias("n_distinct"),
            F.min("lowest_key").alias("lowest_key"),
            F.max("highest_key").alias("highest_key"),
            (
                F.coalesce(F.sum("n_gaps"), F.lit(0)) + F.count_if(F.col("gap") > 0)
            ).alias("n_gaps"),
            F.greatest(F.max("widest_gap"), F.max("gap"), F.lit(0)).alias("widest_gap"),
        )
        .drop("block")
    )
