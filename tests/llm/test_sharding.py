"""Tests for Karmarkar-Karp sharding: balanced sizes, co-located groups and contiguous slots."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starboard.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    stored_size,
    write_shards,
)
from tests.llm.support import (
    make_corpus,
    keeps_clashing_columns,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows


def get_shard_sizes(sizes, shards) -> list[int]:
    shard_sizes = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        shard_sizes[shard] += size
    return sorted(shard_sizes.values())


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_matches_known_results():
    # Largest-first greedy assignment gives sizes of 13 and 17 for two shards.
    sizes = [8, 7, 6, 5, 4]
    assert get_shard_sizes(sizes, partition_by_differencing(sizes, [0, 0])) == [14, 16]
    assert get_shard_sizes(sizes, partition_by_differencing(sizes, [0, 0, 0])) == [
        8,
        11,
        11,
    ]


def test_differencing_accounts_for_initial_shard_sizes():
    assert partition_by_differencing([5, 3], [0, 5, 2]) == [0, 2]


def test_parallel_sharding_stays_balanced_with_skewed_groups(spark, without_broadcast):
    rng = random.Random(1)
    rows = [
        (doc_id, f"own {doc_id}", int(rng.lognormvariate(6, 1)) + 1)
        for doc_id in range(3000)
    ]
    rows += [(3000 + i, "copied", 200) for i in range(1500)] + [(9000, "huge", 250_000)]
    docs = make_df(spark, rows, "doc_id long, name string, bytes long")
    assignments = collect_records(
        assign_shards(docs, 4, F.col("bytes"), F.col("name"), groups_per_lane=300)
    )

    shard_sizes = get_shard_sizes(
        *zip(*((row["bytes"], row["shard"]) for row in assignments))
    )
    assert (
        len(assignments) == len(rows)
        and len(shard_sizes) == 4
        and shard_sizes[-1] - shard_sizes[0] <= 40
    )
    assert len({row["shard"] for row in assignments if row["name"] == "copied"}) == 1
    assert_contiguous_slots(assignments)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "é"),
        (3, "é"),
        (4, "x" * 1_000_000),
        (5, "ab"),
        (6, "cd"),
    ]
    assignments = collect_records(
        assign_shards(
            with_clashing_columns(make_corpus(spark, rows)),
            16,
            stored_size(),
            F.col("text"),
        )
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in assignments], rows)
    assert (
        len({row["shard"] for row in assignments})
        == len({(row["text"] or "", row["shard"]) for row in assignments})
        == 5
    )
    assert keeps_clashing_columns(assignments)
    assert_contiguous_slots(assignments)


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(doc_id, "x" * (doc_id % 10)) for doc_id in range(40)]
    write_shards(make_corpus(spark, rows), str(tmp_path / "shards"), 3)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(
        collect_rows(
            spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
        ),
        rows,
    )
