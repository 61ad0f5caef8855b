"""Naive Bayes classifier that predicts a job's sector from the words in its title.

Sectors are free text, so both the label set and the vocabulary are unbounded. The model is therefore a sparse table
of observed word and sector pairs, rather than a dense matrix that must fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.text import words
from starboard.operators.lookup import lookup
from starboard.storage.scratch import materialize, materialize_with_metric

# Each word's sector distribution is smoothed towards the overall prior, which counts as this many rows.
PRIOR_ROWS = 10.0
# A word seen with more sectors than this is considered broad. The threshold does not affect predictions.
BROAD_SECTORS = 64

# Evidence is stored in fixed point, as integer millionths, so that sums do not depend on row order. It is rounded
# up so that ties go to the sector that the words support.
_UNIT = 1_000_000
# Sentinel added to every title. It maps to the most common sector, which is predicted if no other word is known.
_FALLBACK_WORD = ""
# Odds are summed within log-odds buckets (levels) of this width, so that long titles cannot overflow a double.
_LEVEL = 500


def train_sector_model(labelled: DataFrame) -> DataFrame:
    """Train on ``title`` and ``sector``. Returns ``word``, ``sector``, the sector's ``prior`` and ``evidence``.

    Evidence is the log likelihood ratio of the word for this sector versus the sectors it was never seen with.
    """
    sector_counts, n_rows = materialize_with_metric(
        labelled.groupBy("sector").count(), F.sum("count")
    )
    priors = sector_counts.select(
        "sector", (F.col("count") / (n_rows or 1)).alias("prior")
    )
    word_counts = materialize(
        labelled.select("sector", F.explode(words(F.col("title"))).alias("word"))
        .groupBy("word", "sector")
        .count()
    )
    evidence = F.log1p(F.col("count") / (PRIOR_ROWS * F.col("prior"))) * _UNIT
    word_evidence = lookup(word_counts, priors, ["sector"]).select(
        "word", "sector", "prior", F.ceil(evidence).alias("evidence")
    )
    most_common_sector = priors.orderBy(F.desc("prior"), "sector").limit(1)
    fallback = most_common_sector.withColumns(
        {"word": F.lit(_FALLBACK_WORD), "evidence": F.lit(0)}
    )
    return materialize(word_evidence.unionByName(fallback))


def with_predicted_sector(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_sector`` and its posterior probability, ``confidence``.

    Broad words match many sectors, so each distinct combination of them is scored once and reused across titles.
    Each title then adjusts the scores of only the few sectors that its remaining words match.
    """
    normalized = df.withColumn("_title", F.lower(F.coalesce("title", F.lit(""))))
    title_words = F.explode(
        F.array_append(words(F.col("_title")), _FALLBACK_WORD)
    ).alias("word")
    is_broad = (F.count("*") > BROAD_SECTORS) | (F.col("word") == _FALLBACK_WORD)
    vocabulary = model.groupBy("word").agg(is_broad.alias("is_broad"))
    exploded_words = (
        normalized.select("_title").distinct().select("_title", title_words)
    )
    titles = materialize(
        lookup(
            exploded_words,
            vocabulary,
            ["word"],
            "inner",
            probe=normalized.select(title_words),
        )
        .groupBy("_title")
        .agg(
            F.expr("sort_array(collect_list(word) FILTER (WHERE is_broad)) AS broad"),
            F.expr("collect_list(word) FILTER (WHERE NOT is_broad) AS narrow"),
        )
    )
    broad_evidence = materialize(
        _sum_evidence(titles.select("broad").distinct(), "broad", model)
    )
    baseline = broad_evidence.selectExpr("broad", "sector", "evidence AS earlier")
    narrow_evidence = lookup(
        materialize(_sum_evidence(titles, "narrow", model)),
        baseline,
        ["broad", "sector"],
    ).fillna({"earlier": 0})
    broad_gains = lookup(
        titles.drop("narrow"),
        _compute_odds_gains(broad_evidence.withColumn("earlier", F.lit(0)), "broad"),
        ["broad"],
    )

    # The normalizer is the sum of the priors (1) plus the gains from the evidence, all relative to the best odds.
    normalizer = "aggregate(gains, exp(-best.log_odds), (sum, each) -> sum + each.gain * exp(each.level - best.log_odds))"
    predictions = (
        broad_gains.drop("broad")
        .unionByName(_compute_odds_gains(narrow_evidence, "_title"))
        .groupBy("_title")
        .agg(
            F.max("best").alias("best"),
            F.collect_list(F.struct("level", "gain")).alias("gains"),
        )
        .selectExpr(
            "_title",
            "best.sector AS predicted_sector",
            f"round(1 / {normalizer}, 6) AS confidence",
        )
    )
    return lookup(normalized, materialize(predictions), ["_title"]).drop("_title")


def _sum_evidence(df: DataFrame, words_column: str, model: DataFrame) -> DataFrame:
    """Sum the ``evidence`` of the words in ``words_column`` for each row and ``sector``."""
    word_evidence = lookup(
        df.withColumn("word", F.explode(words_column)), model, ["word"], "inner"
    )
    return word_evidence.groupBy(*df.columns, "sector", "prior").agg(
        F.sum("evidence").alias("evidence")
    )


def _compute_odds_gains(candidates: DataFrame, key: str) -> DataFrame:
    """Return the ``best`` sector and the odds ``gain`` for each ``key`` and ``level``.

    The gain is the increase in odds from adding ``evidence`` to the baseline evidence in ``earlier``.
    """
    return (
        candidates.selectExpr(
            "*", f"ln(prior) + (earlier + evidence) / {_UNIT} AS log_odds"
        )
        .selectExpr("*", f"{_LEVEL} * floor(log_odds / {_LEVEL} + 0.5) AS level")
        .groupBy(key, "level")
        .agg(
            F.max(F.struct("log_odds", "sector")).alias("best"),
            F.expr(f"sum(-expm1(-evidence / {_UNIT}) * exp(log_odds - level)) AS gain"),
        )
    )
