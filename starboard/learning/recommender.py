"""Recommend companies based on their co-occurrence in application histories.

An applicant's *anchor* is the most popular company that they applied to. Each applicant contributes a bidirectional
link between their anchor and each of their other companies. The number of links is linear in the number of
applications, whereas pairing all of an applicant's companies would be quadratic. A company's score is its share of
the anchor's total link weight, smoothed towards its overall popularity.

Every company has a score for every applicant, but the exact top n are found without scoring them all. For an
applicant who has applied to k companies, the top n new ones are within the first n + k of the anchor's ranking,
and each of those is either linked to the anchor or among the n + k most popular.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.grouping import union_all
from starboard.operators.lookup import Lookup, lookup, lookup_all
from starboard.operators.ordering import SlicedWindow
from starboard.storage.scratch import materialize, materialize_with_metric

# Smoothing strength: the popularity prior counts as this many links per anchor.
PRIOR_LINKS = 20.0
_RANKS_PER_BLOCK = 4096


def recommend(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` companies that each applicant has not yet applied to.

    The output columns are ``applicant``, ``place`` (the rank), ``company`` and ``score``.
    """
    pairs, n_pairs = materialize_with_metric(
        pairs.select("applicant", "company").distinct(), F.count("*")
    )
    popularity = materialize(
        pairs.groupBy("company").agg(
            (F.count("*") / max(n_pairs, 1)).alias("popularity")
        )
    )
    profiles = materialize(
        lookup(pairs, popularity, ["company"])
        .groupBy("applicant")
        .agg(
            F.max_by("company", F.struct("popularity", "company")).alias("anchor"),
            F.count("*").alias("n_own"),
        )
        .withColumn("depth", F.col("n_own") + top_n)
    )
    rankings = materialize(
        _rank_companies(
            _score_candidates(pairs, profiles, popularity), ["anchor"], by="score"
        )
    )

    candidates = lookup(
        _explode_ranks(profiles, "applicant"), rankings, ["anchor", "rank"], "inner"
    )
    final_rank = F.row_number().over(Window.partitionBy("applicant").orderBy("rank"))
    return (
        candidates.join(pairs, ["applicant", "company"], "left_anti")
        .select("applicant", final_rank.alias("place"), "company", "score")
        .filter(F.col("place") <= top_n)
    )


def _score_candidates(
    pairs: DataFrame, profiles: DataFrame, popularity: DataFrame
) -> DataFrame:
    """For each ``anchor``, compute the ``score`` of every ``company`` that could be in an applicant's top n."""
    # Down-weight links from applicants who apply to many companies, as each link is less informative.
    links = materialize(
        lookup(pairs, profiles, ["applicant"])
        .filter("company != anchor")
        .selectExpr(
            "stack(2, anchor, company, company, anchor) AS (a, b)",
            "1 / sqrt(n_own) AS weight",
        )
        .groupBy(F.col("a").alias("anchor"), F.col("b").alias("company"))
        .agg(F.sum("weight").alias("weight"))
    )
    depths = profiles.groupBy("anchor").agg(F.max("depth").alias("depth"))
    most_popular = lookup(
        _explode_ranks(depths, "anchor"),
        _rank_companies(popularity, [], by="popularity"),
        ["rank"],
        "inner",
    )
    candidates = materialize(
        union_all(
            [
                links,
                most_popular.select("anchor", "company", F.lit(0.0).alias("weight")),
            ]
        )
        .groupBy("anchor", "company")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = candidates.groupBy("anchor").agg(F.sum("weight").alias("total"))
    score = (F.col("weight") + PRIOR_LINKS * F.col("popularity")) / (
        F.col("total") + PRIOR_LINKS
    )
    scored = lookup_all(
        candidates, [Lookup(totals, ["anchor"]), Lookup(popularity, ["company"])]
    )
    return scored.select("anchor", "company", score.alias("score"))


def _rank_companies(
    companies: DataFrame, partition_keys: list[str], by: str
) -> DataFrame:
    with_sort_key = companies.withColumn("_descending", -F.col(by))
    return (
        SlicedWindow.over(with_sort_key, partition_keys, ["_descending", "company"])
        .row_number("rank")
        .rows.drop("_descending")
    )


def _explode_ranks(df: DataFrame, key: str) -> DataFrame:
    """Explode each row into ``rank`` 1 to ``depth``, in blocks so that a large depth is spread across tasks.

    The result is materialized because Spark would estimate it to be no larger than ``df`` and might broadcast it.
    """
    blocks = df.selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_BLOCK})) AS _first"
    )
    ranks = F.expr(
        f"explode(sequence(_first, least(_first + {_RANKS_PER_BLOCK - 1}, depth)))"
    )
    return materialize(
        blocks.repartition(key, "_first")
        .withColumn("rank", ranks)
        .drop("depth", "_first")
    )
