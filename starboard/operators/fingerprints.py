"""Dimension lookups on 64-bit hashes of natural keys, used only when verified to be collision-free."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.columns import all_not_null
from starboard.model import Dimension
from starboard.operators.lookup import lookup
from starboard.operators.sizes import is_small
from starboard.storage.scratch import materialize_with_metric


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash a natural key. If any key column is null, the result is null and never matches in a join."""
    return F.when(all_not_null(columns), F.xxhash64(*columns))


def fingerprint_column_name(dimension: Dimension) -> str:
    return f"_{dimension.name}_fingerprint"


def fingerprint_members(
    members: DataFrame, dimension: Dimension, is_narrowed: bool = False
) -> DataFrame:
    """Replace the members' natural keys with fingerprints, for joining rows already loaded into the dimension.

    Every fully non-null key in those rows exists in the dimension, so equal fingerprints imply equal keys unless two
    members collide. On a collision, or if the dimension is small enough to broadcast, it is returned unchanged.

    A full dimension shuffles only its fingerprints and is rescanned for the natural keys of any duplicates. A large
    one prefiltered to a batch (``is_narrowed``) shuffles its keys too, so duplicate members need no second scan.
    """
    key_cols = dimension.natural_key
    hash_col = fingerprint_column_name(dimension)
    if not is_narrowed and is_small(members.select(dimension.key, *key_cols)):
        return members
    hashed = members.filter(all_not_null(key_cols)).withColumn(
        hash_col, fingerprint(key_cols)
    )
    candidates = (
        _find_collisions(hashed, hash_col, key_cols)
        if is_narrowed
        else _find_duplicate_values(hashed, hash_col)
    )
    duplicate_hashes, n_duplicates = materialize_with_metric(candidates, F.count("*"))
    if n_duplicates:
        distinct_keys = lookup(
            hashed.select(hash_col, *key_cols),
            duplicate_hashes,
            [hash_col],
            "left_semi",
        ).distinct()
        if not _find_duplicate_values(distinct_keys, hash_col).isEmpty():
            return members
    return hashed.select(dimension.key, hash_col)


def _find_collisions(
    df: DataFrame, hash_col: str, key_cols: Sequence[str]
) -> DataFrame:
    keys_differ = F.expr(
        " OR ".join(f"min(`{key_col}`) != max(`{key_col}`)" for key_col in key_cols)
    )
    return (
        df.groupBy(hash_col)
        .agg(keys_differ.alias("differ"))
        .filter("differ")
        .select(hash_col)
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).count().filter("count > 1").select(column)
