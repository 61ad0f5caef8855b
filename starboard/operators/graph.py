"""Connected components and PageRank, implemented as iterative joins and aggregations.

Each iteration is materialized to scratch storage, so query plans stay small and losing an executor recomputes at most
one iteration. Intermediate results are deleted once the final result is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.operators.grouping import union_all
from starboard.operators.lookup import Lookup, lookup, lookup_all
from starboard.operators.sizes import is_small
from starboard.storage.scratch import (
    materialize,
    materialize_with_metric,
    self_cleaning,
)

EDGES_PER_SHARD = 50_000


def link_by_shared_value(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Build links ``(a, b)`` that connect all ``node`` values sharing the same non-null ``value_columns``.

    Each node is linked only to the minimum node for that value, so a value shared by n nodes produces n - 1 links.
    """
    shared_values = (
        df.groupBy(*value_columns)
        .agg(F.min("node").alias("b"), F.max("node").alias("_greatest"))
        .filter(F.col("b") != F.col("_greatest"))
        .drop("_greatest")
    )
    return lookup(df, shared_values, value_columns, "inner").select(
        F.col("node").alias("a"), "b"
    )


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component's ``least_node`` and ``group_size`` for each distinct ``node``, given links ``(a, b)``."""
    labels = _component_labels(links)
    components = labels.groupBy("label").agg(
        F.min("node").alias("least_node"), F.count("*").alias("group_size")
    )
    return nodes.join(lookup(labels, components, ["label"]), "node", "left").select(
        "node",
        F.coalesce("least_node", "node").alias("least_node"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


@self_cleaning
def _component_labels(links: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every linked ``node`` using randomized contraction.

    Each iteration merges a node into the node with the smallest hash among itself and its neighbours. The graph
    shrinks by a constant factor in expectation, so a chain of n nodes takes O(log n) iterations rather than n
    (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The first iteration compares
    node values instead of hashes, which contracts each star from ``link_by_shared_value`` to its centre in one step.
    """
    label_mappings: list[DataFrame] = []
    edges, n_edges = _distinct_edges(links)
    while n_edges:
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        hash_a, hash_b = (
            F.xxhash64(endpoint, F.lit(len(label_mappings))) for endpoint in "ab"
        )
        min_hash_endpoint = F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b"))
        label = (
            F.min_by(min_hash_endpoint, F.least(hash_a, hash_b))
            if label_mappings
            else F.min("a")
        )
        mapping = materialize(endpoints.groupBy("node").agg(label.alias("label")))
        label_mappings.append(mapping)
        relabelled = lookup_all(
            edges,
            [
                Lookup(mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
                for endpoint in "ab"
            ],
        )
        edges, n_edges = _distinct_edges(
            relabelled.selectExpr("new_a AS a", "new_b AS b")
        )

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        resolved = lookup(mapping, labels.toDF("label", "final"), ["label"])
        labels = materialize(
            resolved.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _distinct_edges(links: DataFrame) -> tuple[DataFrame, int]:
    edges = (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize_with_metric(edges, F.count("*"))


@self_cleaning
def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each distinct ``node`` over edges ``(source, target, weight)``.

    Scores are initialized uniformly and sum to 1. A sink (no outgoing edges) distributes its score across all nodes.
    """
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("outflow"),
        F.ceil(F.count("*") / EDGES_PER_SHARD).alias("n_shards"),
    )
    # Shard the edges of high-degree nodes to limit skew. The node's score is replicated to each shard.
    normalized_edges = lookup(edges, source_stats, ["source"]).select(
        "source",
        F.pmod(F.xxhash64("target"), F.col("n_shards")).alias("shard"),
        "target",
        (F.col("weight") / F.col("outflow")).alias("share"),
    )
    initial_state = nodes.join(
        source_stats.selectExpr("source AS node", "n_shards"), "node", "left"
    )
    metrics_expr = F.struct(
        F.count("*").alias("n_nodes"),
        F.count_if(F.isnull("n_shards")).alias("n_sinks"),
        F.sum(F.when(F.isnull("n_shards"), F.col("received")).otherwise(0.0)).alias(
            "sunk"
        ),
    )
    # A node's score is the sum of its incoming contributions plus a base score common to all nodes.
    state, metrics = materialize_with_metric(
        initial_state.withColumn("received", F.lit(0.0)), metrics_expr
    )
    n_nodes = max(metrics.n_nodes, 1)
    base_score = 1 / n_nodes

    # Unless the scores can be broadcast, repartition the edges once so that iterations shuffle only the scores.
    normalized_edges = materialize(normalized_edges)
    normalized_edges = (
        normalized_edges
        if is_small(state)
        else normalized_edges.repartition("source", "shard")
    ).persist()
    try:
        for _ in range(iterations):
            source_scores = state.select(
                F.col("node").alias("source"),
                F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard"),
                ((F.col("received") + base_score) * damping).alias("sent"),
            )
            contributions = normalized_edges.join(
                source_scores, ["source", "shard"]
            ).selectExpr("target AS node", "sent * share AS received")
            next_state = (
                union_all([state.withColumn("received", F.lit(0.0)), contributions])
                .groupBy("node")
                .agg(
                    F.max("n_shards").alias("n_shards"),
                    F.sum("received").alias("received"),
                )
            )
            base_score = (
                1
                - damping
                + damping * ((metrics.sunk or 0.0) + base_score * metrics.n_sinks)
            ) / n_nodes
            state, metrics = materialize_with_metric(next_state, metrics_expr)
    finally:
        normalized_edges.unpersist()
    return state.select("node", (F.col("received") + base_score).alias("score"))
