"""Surrogate keys without a central counter. With either strategy, a retried task generates the same set of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.columns import quote_columns
from starboard.operators.ordering import ROW_INDEX_BITS, with_global_row_number
from starboard.session import get_shuffle_partitions


def with_unique_keys(df: DataFrame, key_column: str, above: int) -> DataFrame:
    """Add unique keys greater than ``above`` to an already shuffled DataFrame, without another shuffle.

    Partition ``i`` of ``n`` assigns the offsets ``i``, ``i + n``, ``i + 2n`` and so on. No partition needs another's
    row count, and few keys go unused as long as the partitions are roughly balanced.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = f"if(spark_partition_id() < {n_partitions}, spark_partition_id(), raise_error('rows must be shuffled to get keys'))"
    row_index = f"monotonically_increasing_id() % {2**ROW_INDEX_BITS}"
    return df.selectExpr(
        f"{above}L + 1 + {partition_id} + {n_partitions} * ({row_index}) AS {key_column}",
        "*",
    )


def cluster_by_range(df: DataFrame, column: str, distinct: bool = False) -> DataFrame:
    """Range-partition evenly by ``column``, so that each value spans few files while hot values are still split.

    Identical rows land in the same partition, so ``distinct`` deduplicates without an extra shuffle.
    """
    row_hash = F.expr(f"xxhash64({quote_columns(df.columns)})")
    partitioned = df.repartitionByRange(column, row_hash)
    if distinct:
        partitioned = (
            partitioned.withColumn("_spread", row_hash).distinct().drop("_spread")
        )
    return partitioned.sortWithinPartitions(column, *df.columns)


def with_dense_keys(
    df: DataFrame, key_column: str, above: int, order: Sequence[str]
) -> DataFrame:
    """Add consecutive keys ``above + 1``, ``above + 2``, ... sorted by ``order``, which must be unique per row.

    The keys depend only on the data, at the cost of sorting and materializing it once.
    """
    return with_global_row_number(df, order, key_column).select(
        (F.col(key_column) + above).alias(key_column), *df.columns
    )
