"""Tests for operator correctness against brute-force references and for partition balance under key skew."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starboard.functions.dates import date_key, date_from_key, normalize_epoch_seconds
from starboard.functions.text import fold_name
from starboard.operators import graph
from starboard.operators.calendar import build_calendar
from starboard.operators.copies import find_duplicates
from starboard.operators.gaps import summarize_key_ranges
from starboard.operators.keys import cluster_by_range, with_dense_keys, with_unique_keys
from starboard.operators.lookup import lookup, prefilter_by_keys
from starboard.operators.ordering import ROWS_PER_SLICE, SlicedWindow
from starboard.operators.sizes import estimate_size_bytes
from starboard.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    physical_plan,
    collect_rows,
)

# With eight shuffle partitions, a balanced partition holds 0.125 of the rows; an unsplit hot key would exceed 0.33.
MAX_PARTITION_SHARE = 0.27


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.fixture
def names(spark):
    rows = [(7, "again"), (None, "nobody"), *((key, str(key)) for key in range(500))]
    return make_df(spark, rows, "key long, name string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, without_broadcast, how):
    result = lookup(skewed, names, ["key"], how)
    assert "_salt" in physical_plan(result)
    assert_same_rows(collect_rows(result), collect_rows(skewed.join(names, "key", how)))


def test_lookup_balances_hot_and_null_keys(
    skewed, names, without_broadcast, uncoalesced
):
    assert largest_partition_share(skewed.join(names, "key", "left")) > 0.33
    assert largest_partition_share(lookup(skewed, names, ["key"])) < MAX_PARTITION_SHARE


def test_lookup_balances_exact_duplicate_rows(
    spark, names, without_broadcast, uncoalesced
):
    duplicates = spark.range(30_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 8, id) AS key"
    )
    assert (
        largest_partition_share(lookup(duplicates, names, ["key"]))
        < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_prefilters_large_table_by_keys_of_small_input(spark, names, how):
    table = spark.range(3_000_000).selectExpr("2 * id AS key", "id AS half")
    result = lookup(names, table, ["key"], how)
    assert "_asked_key" in physical_plan(result)
    expected = names.join(
        spark.range(250).selectExpr("2 * id AS key", "id AS half"), "key", how
    )
    assert_same_rows(collect_rows(result), collect_rows(expected))


def test_prefilter_keeps_requested_null_keys(spark):
    table = spark.range(3_000_000).selectExpr("nullif(id, 5) AS key")
    assert_same_rows(
        collect_rows(
            prefilter_by_keys(
                table, make_df(spark, [(None,), (5,), (6,), (6,)], "key long")
            )
        ),
        [(None,), (6,)],
    )


def test_lookup_respects_broadcast_threshold(spark, skewed, names):
    assert "BroadcastHashJoin" in physical_plan(lookup(skewed, names, ["key"]))
    large_input = spark.range(3_000_000).toDF("key")
    large_table = spark.range(10**9).toDF("key")
    assert "Broadcast" not in physical_plan(lookup(large_input, large_table, ["key"]))
    broadcast_columns = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: \[(.*)#",
        physical_plan(lookup(skewed, large_table, ["key"])),
    )
    assert broadcast_columns == ["_asked_key"]


def test_table_that_is_small_only_when_compressed_is_not_broadcast(spark):
    table = materialize(
        spark.range(300_000).selectExpr(
            "xxhash64(id) AS key", "repeat('x', 400) AS address"
        )
    )
    assert estimate_size_bytes(table) < 5 * 2**20
    plan = physical_plan(lookup(spark.range(3_000_000).toDF("key"), table, ["key"]))
    assert "Broadcast" not in plan and "ShuffledHashJoin" not in plan


def test_lookup_rejects_mismatched_join_key_types(skewed, names):
    with pytest.raises(TypeError):
        lookup(skewed, names.withColumn("key", F.col("key").cast("int")), ["key"])


def test_find_duplicates_balances_hot_keys(skewed, without_broadcast, uncoalesced):
    duplicates = find_duplicates(skewed, ["key"], "id")
    key_window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.min("id").over(key_window).alias("original"),
        F.count("*").over(key_window),
    )
    assert_same_rows(
        collect_rows(duplicates), collect_rows(expected.filter("id != original"))
    )
    assert largest_partition_share(duplicates) < MAX_PARTITION_SHARE


@pytest.mark.parametrize("n_rows", [0, 1, 40, ROWS_PER_SLICE, 3000])
def test_sliced_window_matches_plain_window(spark, uncoalesced, n_rows):
    rng = random.Random(n_rows)
    groups = ["hot"] * 6 + [None, "", "é", '"\\', "\U0001f600", "Ａ"]
    times = [
        None,
        datetime(1, 1, 1),
        *(datetime(2024, 9, 29, 2, 30) + timedelta(microseconds=n) for n in range(9)),
    ]
    values = [
        (rng.choice(groups), rng.choice(times), n, rng.choice([None, n]))
        for n in range(n_rows)
    ]
    df = make_df(spark, values, "team string, time timestamp_ntz, n long, value long")

    sliced = (
        SlicedWindow.over(df, ["team"], ["time", "n"])
        .lag("value", "a")
        .lead("value", "b")
        .row_number("c")
    )
    window = Window.partitionBy("team").orderBy("time", "n")
    expected = df.select(
        "*",
        *(f.over(window) for f in (F.lag("value"), F.lead("value"), F.row_number())),
    )
    assert_same_rows(collect_rows(sliced.rows), collect_rows(expected))


def test_sliced_window_balances_hot_keys(skewed, uncoalesced):
    window = SlicedWindow.over(skewed, ["key"], ["id"])
    assert (
        largest_partition_share(window.lag("id", "before").rows) < MAX_PARTITION_SHARE
    )
    assert (
        largest_partition_share(window.row_number("place").rows) < MAX_PARTITION_SHARE
    )


def test_unique_keys_are_compact_and_range_clustering_balances_hot_keys(
    skewed, uncoalesced
):
    keyed = with_unique_keys(cluster_by_range(skewed, "key"), "new_key", above=2**40)
    keys = {row[0] for row in collect_rows(keyed)}
    assert len(keys) == 30_000
    assert 2**40 < min(keys) and max(keys) < 2**40 + 45_000
    assert largest_partition_share(keyed) < MAX_PARTITION_SHARE


def test_unique_keys_reject_too_many_partitions(skewed):
    with pytest.raises(Exception, match="must be shuffled"):
        collect_rows(with_unique_keys(skewed.repartition(9), "new_key", above=0))


def test_dense_keys_follow_sort_order_without_single_partition_shuffle(skewed):
    keyed = with_dense_keys(skewed.repartition(5), "new_key", above=100, order=["id"])
    assert "SinglePartition" not in physical_plan(keyed)
    assert sorted(collect_rows(keyed.select("id", "new_key"))) == [
        (n, n + 101) for n in range(30_000)
    ]


def test_key_ranges_count_gaps_across_all_block_boundaries(spark):
    rng = random.Random(5)
    boundary_keys = [
        sign * 2**bits + offset
        for sign in (-1, 1)
        for bits in (6, 26, 46, 61)
        for offset in range(-3, 3)
    ]
    groups = {
        "dense": list(range(-200, 200)),
        "repeated": [rng.randrange(-300, 300) for _ in range(400)],
        "sparse": rng.sample(boundary_keys, 36),
        "single": [2**63 - 1],
        "lowest": [-(2**63), -(2**63) + 63],
    }
    expected = []
    for name, keys in groups.items():
        gaps = [
            high - low - 1 for low, high in pairwise(sorted(keys)) if high - low > 1
        ]
        expected.append(
            (
                name,
                len(keys),
                len(set(keys)),
                min(keys),
                max(keys),
                len(gaps),
                max(gaps, default=0),
            )
        )
    df = make_df(
        spark,
        [(name, key) for name, keys in groups.items() for key in keys],
        "name string, key long",
    )
    assert_same_rows(collect_rows(summarize_key_ranges(df, "name", "key")), expected)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = list(range(100, 700))
    random.Random(2).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    nodes = sorted({0, *(node for edge in edges for node in edge)})
    components = graph.connected_components(
        make_df(spark, zip(nodes), "node long"), make_df(spark, edges, "a long, b long")
    )

    def get_expected_component(node):
        return (
            (1000, 2001)
            if node >= 1000
            else (100, 600) if node >= 100 else (1, 2) if node in (1, 2) else (node, 1)
        )

    assert sorted(collect_rows(components)) == [
        (node, *get_expected_component(node)) for node in nodes
    ]


def test_shared_value_produces_one_edge_per_node(spark):
    node_values = spark.range(2000).selectExpr("id AS node", "'same' AS value")
    assert (
        graph.link_by_shared_value(node_values, ["value"]).filter("a != b").count()
        == 1999
    )


def test_page_rank_matches_power_iteration_with_sharded_hub(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 4)
    weights = np.random.default_rng(0).integers(-8, 4, (30, 30)).clip(0)
    weights[0], weights[25:] = 2, 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(out_weights > 0, weights / out_weights.clip(1), 1 / 30)
    scores = np.full(30, 1 / 30)
    for _ in range(3):
        scores = 0.15 / 30 + 0.85 * scores @ transition_matrix

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    nodes = spark.range(30).toDF("node")
    ranked = graph.page_rank(
        nodes, make_df(spark, edges, "source long, target long, weight long"), 3
    )
    assert_same_rows(collect_rows(ranked), enumerate(scores.tolist()))


def test_date_keys_match_calendar(spark):
    calendar = build_calendar(spark)
    last_second = F.unix_date("fulldate").cast("long") * 86_400 + 86_399
    is_match = (date_key(last_second) == F.col("dim_date_id")) & (
        date_from_key(F.col("dim_date_id")) == F.col("fulldate")
    )
    summary = calendar.agg(F.count_if(is_match), F.min("fulldate"), F.max("fulldate"))
    assert collect_rows(summary) == [(10_950, date(2009, 1, 1), date(2038, 12, 24))]


def test_calendar_numbers_weekdays_from_sunday_and_uses_iso_weeks(spark):
    assert collect_rows(build_calendar(spark, date(2010, 1, 3), days=2)) == [
        (1, date(2010, 1, 3), 1, 3, 3, 53, 1, 2010),
        (2, date(2010, 1, 4), 2, 4, 4, 1, 1, 2010),
    ]


def test_rescales_only_subsecond_epochs_within_calendar_range(spark):
    max_seconds = 2_176_847_999
    subsecond_cases = {
        (max_seconds + 1) * scale - 1: max_seconds for scale in (10**3, 10**6, 10**9)
    }
    expected = subsecond_cases | {
        epoch: epoch
        for epoch in (None, -1, 0, max_seconds, (max_seconds + 1) * 1000, 2**63 - 1)
    }
    epochs = make_df(spark, zip(expected), "epoch long")
    assert (
        dict(
            collect_rows(
                epochs.select("epoch", normalize_epoch_seconds(F.col("epoch")))
            )
        )
        == expected
    )


def test_fold_name_strips_precomposed_and_combining_accents_and_keeps_non_latin_scripts(
    spark,
):
    expected = {
        "Zoé": "zoe",
        "ZOE\u0301 ": "zoe",
        "Łø-Đ'ệ": "lode",
        " -": None,
        None: None,
    }
    expected |= {name: name for name in ("किरण", "李")}
    names = make_df(spark, zip(expected), "name string")
    assert (
        dict(collect_rows(names.select("name", fold_name(F.col("name"))))) == expected
    )
