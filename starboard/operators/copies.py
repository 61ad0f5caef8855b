"""Duplicate row detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.operators.lookup import lookup


def find_duplicates(df: DataFrame, key_cols: Sequence[str], rank_col: str) -> DataFrame:
    """Return the rows that match a lower-ranked row on ``key_cols``, using null-safe equality.

    Adds ``original`` (the group's lowest rank) and ``n_copies`` (the group's size). Values of ``rank_col`` must be
    unique. Uses an aggregation and a lookup because a window would sort all rows of a group in one task.
    """
    key_struct = F.struct(*key_cols).alias("_identity")
    duplicate_groups = (
        df.groupBy(*key_cols)
        .agg(F.min(rank_col).alias("original"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .select(key_struct, "original", "n_copies")
    )
    matched = lookup(
        df.select("*", key_struct), duplicate_groups, ["_identity"], "inner"
    )
    return matched.filter(F.col(rank_col) != F.col("original")).drop("_identity")
