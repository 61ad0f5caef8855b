"""Union-find over an edge table, implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.operators.grouping import union_all
from starboard.operators.lookup import Lookup, lookup, lookup_all
from starboard.storage.scratch import (
    materialize,
    materialize_with_metric,
    self_cleaning,
)


@self_cleaning
def find_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges ``(a, b)`` to its ``root``, the smallest node in its connected component.

    Each pass merges every set with its smallest neighbour and compresses paths by pointer jumping. A set not merged
    in one pass is merged in the next, so the number of passes is logarithmic. Each pass is written to scratch space.
    """
    forests = []
    edges, n_edges = _materialize_unresolved_edges(links)
    while n_edges:
        forest = compress_paths(
            materialize(
                edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
            )
        )
        forests.append(forest)
        joined = lookup_all(
            edges,
            [
                Lookup(forest.toDF(endpoint, f"root_{endpoint}"), [endpoint])
                for endpoint in "ab"
            ],
        )
        edges, n_edges = _materialize_unresolved_edges(
            joined.selectExpr("coalesce(root_a, a) AS a", "coalesce(root_b, b) AS b")
        )
    if len(forests) > 1:
        return compress_paths(union_all(forests))
    return forests[0] if forests else edges.toDF("node", "root")


def _materialize_unresolved_edges(links: DataFrame) -> tuple[DataFrame, int]:
    edges = (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize_with_metric(edges, F.count("*"))


def compress_paths(forest: DataFrame) -> DataFrame:
    """Point each ``node`` directly at the ``root`` of its tree, halving all path lengths on each iteration."""
    n_updated = True
    while n_updated:
        updated = lookup(forest, forest.toDF("root", "above"), ["root"])
        updated = updated.selectExpr(
            "node", "coalesce(above, root) AS root", "above IS NOT NULL AS has_moved"
        )
        updated, n_updated = materialize_with_metric(updated, F.count_if("has_moved"))
        forest = updated.drop("has_moved")
    return forest
