"""Size-balanced sharding that co-locates groups of rows, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the largest spread
are merged, pairing the heaviest shard of one with the lightest of the other, until only one remains.

No single task processes all groups. The few heavy groups are assigned first. The rest are hashed into buckets (lanes)
that are balanced in parallel, each offsetting its share of the existing skew. One lane is reserved for a final pass
that corrects the remaining skew, so the result is as balanced as a single run over all groups.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.llm.documents import text_or_empty, unwrap_rows
from starboard.operators.grouping import union_all
from starboard.operators.lookup import lookup
from starboard.operators.ordering import SlicedWindow
from starboard.storage.scratch import materialize, self_cleaning

GROUPS_PER_LANE = 32_768

# A group is heavy if its size exceeds this fraction of a lane's average contribution to one shard.
_HEAVY_SHARE = 1 / 8


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one byte for a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group_key: Column,
    groups_per_lane: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a ``slot``, numbered consecutively from 0 within the shard.

    Rows with the same ``group_key`` get the same shard and adjacent slots, ordered by ``doc_id``. A null key is
    treated as an empty string and a null size as 0. A group larger than the average shard size gets its own shard.
    If there are fewer groups than shards, some shards stay empty. Duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = df.select(
        F.unhex(F.md5(F.coalesce(group_key.cast("string"), F.lit("")))).alias("group"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        "doc_id",
        F.struct("*").alias("row"),
    )
    shards = _assign_group_shards(
        keyed.groupBy("group").agg(F.sum("size").alias("size")),
        n_shards,
        groups_per_lane,
    )
    # Use the partition ID as a tiebreaker so the sort can split runs of rows with otherwise identical keys.
    sharded = lookup(
        keyed.drop("size").withColumn("origin", F.spark_partition_id()),
        shards,
        ["group"],
        "inner",
    )
    numbered = (
        SlicedWindow.over(sharded, ["shard"], ["group", "doc_id", "origin"])
        .row_number("slot")
        .rows
    )
    return unwrap_rows(numbered, {"shard": F.col("shard"), "slot": F.col("slot") - 1})


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write a corpus to a new directory as Parquet partitioned by shard, co-locating identical texts."""
    assign_shards(docs, n_shards, stored_size(), F.col("text")).write.partitionBy(
        "shard"
    ).parquet(output_dir)


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> list[int]:
    """Return the shard index of each item, given the shards' existing ``loads``.

    A partial partition lists its non-empty parts as (load, node) tuples in descending order of load. Nodes below
    ``len(loads)`` represent the shards. Each union makes the smaller node the parent, so every item's final root is
    its shard index.
    """
    n_shards = len(loads)
    parent = list(range(n_shards + len(sizes)))

    def to_heap_entry(
        parts: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        parts.sort(reverse=True)
        return (parts[-1][0] if len(parts) == n_shards else 0) - parts[0][0], parts

    heap = [to_heap_entry([(size, item)]) for item, size in enumerate(sizes, n_shards)]
    heap.append(to_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Each side's heaviest parts line up with the other side's empty parts, so they carry over unmerged.
        n_left_unpaired = n_shards - len(right)
        n_right_unpaired = n_shards - len(left)
        parts = left[:n_left_unpaired] + right[:n_right_unpaired]
        for (load_a, a), (load_b, b) in zip(
            left[n_left_unpaired:], reversed(right[n_right_unpaired:])
        ):
            parent[max(a, b)] = min(a, b)
            parts.append((load_a + load_b, min(a, b)))
        heapq.heappush(heap, to_heap_entry(parts))
    for node in range(len(parent)):
        parent[node] = parent[parent[node]]
    return parent[n_shards:]


@self_cleaning
def _assign_group_shards(
    groups: DataFrame, n_shards: int, groups_per_lane: int
) -> DataFrame:
    # This minimum lane size guarantees that at most half of any set of groups is heavy.
    lane_size = max(groups_per_lane, math.ceil(4 * n_shards / _HEAVY_SHARE))
    assignments, _ = _place(materialize(groups), [0] * n_shards, lane_size)
    return union_all(assignments).drop("size")


def _place(
    groups: DataFrame, loads: list[int], lane_size: int
) -> tuple[list[DataFrame], list[int]]:
    """Assign each group a ``shard`` and return the assignment DataFrames and updated shard loads."""
    n_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    n_lanes = math.ceil(n_groups / lane_size)
    assignments = []
    if n_lanes > 1:
        is_heavy = F.col("size") > _HEAVY_SHARE * total_size / (n_lanes * len(loads))
        assignments, loads = _place(groups.filter(is_heavy), loads, lane_size)
        groups = groups.filter(~is_heavy)

    bucketed = groups.withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(max(n_lanes, 1)))
    )
    passes = (
        [("lane > 0", n_lanes), ("lane = 0", 1)] if n_lanes > 1 else [("lane = 0", 1)]
    )
    for lane_filter, load_divisor in passes:
        assignments.append(
            _balance_lanes(
                bucketed.filter(lane_filter), [load / load_divisor for load in loads]
            )
        )
        added_loads = dict(assignments[-1].groupBy("shard").sum("size").collect())
        loads = [load + added_loads.get(shard, 0) for shard, load in enumerate(loads)]
    return assignments, loads


def _balance_lanes(bucketed: DataFrame, loads: list[float]) -> DataFrame:
    def balance_lane(lane: pa.Table) -> pa.Table:
        lane = lane.select(["group", "size"]).sort_by("group")
        return lane.append_column(
            "shard",
            pa.array(
                partition_by_differencing(lane["size"].to_pylist(), loads), pa.int32()
            ),
        )

    return materialize(
        bucketed.groupBy("lane").applyInArrow(
            balance_lane, "group binary, size long, shard int"
        )
    )
