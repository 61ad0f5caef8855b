"""Predict the number of applicants for an advert from its content.

The model is fitted to ``ln(1 + n_applicants)``, so that a few very popular adverts do not dominate, and has two
parts. A ridge regression, solved in one pass, fits the common terms: title words, sector, status and active
duration. The remaining terms, companies and cities have too high a cardinality for a weight vector, so they are
target-encoded in lookup tables instead: each gets the mean residual of its adverts, shrunk towards 0.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.text import normalize_name, words
from starboard.model import PLAUSIBLE_ACTIVE_DAYS
from starboard.operators.lookup import Lookup, lookup, lookup_all
from starboard.storage.scratch import materialize, materialize_with_metric

# Smoothing strength: the effect of a term, company or city seen on this many adverts is shrunk by half.
PRIOR_ADVERTS = 15.0
# Maximum number of terms fitted jointly; the solver's matrix is quadratic in this. The rest use a lookup table.
JOINT_TERMS = 1024

_GROUP_COLUMNS = ("company", "city")


@dataclass(frozen=True)
class DemandModel:
    regression: PipelineModel
    highest_label: float
    term_weights: DataFrame | None = None
    effects: tuple[Lookup, ...] = ()

    @classmethod
    def train(cls, adverts: DataFrame) -> DemandModel | None:
        """Train on adverts with a known ``n_applicants``. Returns None if the input is empty."""
        examples, stats = materialize_with_metric(
            adverts.select(
                *_feature_columns(), F.log1p("n_applicants").alias("_label")
            ),
            F.struct(F.count("*").alias("n_adverts"), F.max("_label").alias("highest")),
        )
        if not stats.n_adverts:
            return None
        vectorizer = CountVectorizer(
            inputCol="_terms", outputCol="_vector", vocabSize=JOINT_TERMS
        )
        ridge = LinearRegression(
            featuresCol="_vector",
            labelCol="_label",
            predictionCol="_estimate",
            regParam=PRIOR_ADVERTS / stats.n_adverts,
            standardization=False,
            solver="normal",
        )
        model = cls(Pipeline(stages=[vectorizer, ridge]).fit(examples), stats.highest)

        if len(model._joint_terms) == JOINT_TERMS:
            # Split each advert's residual across its rare terms.
            weight = F.expr("sum(_label - _estimate)") / (
                F.sum(F.size("_rare_terms")) + PRIOR_ADVERTS
            )
            scored = model.regression.transform(model._with_rare_terms(examples))
            weights = (
                scored.withColumn("_term", F.explode("_rare_terms"))
                .groupBy("_term")
                .agg(weight.alias("_weight"))
            )
            model = replace(model, term_weights=materialize(weights))

        effect = F.sum(F.col("_label") - F.col("_estimate")) / (
            F.count("*") + PRIOR_ADVERTS
        )
        for group in _GROUP_COLUMNS:
            group_effects = (
                model._estimated(examples)
                .groupBy(f"_{group}")
                .agg(effect.alias(f"_{group}_effect"))
            )
            model = replace(
                model,
                effects=(
                    *model.effects,
                    Lookup(materialize(group_effects), [f"_{group}"]),
                ),
            )
        return model

    def predict(self, adverts: DataFrame) -> DataFrame:
        """Add ``predicted_applicants``, clipped between 0 and the maximum seen in training."""
        scored = self._estimated(adverts.select("*", *_feature_columns()))
        clipped = F.least(
            F.greatest("_estimate", F.lit(0.0)), F.lit(self.highest_label)
        )
        return scored.select(
            *adverts.columns, F.expm1(clipped).alias("predicted_applicants")
        )

    @property
    def _joint_terms(self) -> list[str]:
        return self.regression.stages[0].vocabulary

    def _with_rare_terms(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn(
            "_rare_terms",
            F.filter("_terms", lambda term: ~term.isin(self._joint_terms)),
        )

    def _estimated(self, examples: DataFrame) -> DataFrame:
        """Add ``_estimate``. A term, company or city that was not seen in training has no effect."""
        lookups = self.effects
        if self.term_weights is not None:
            examples = self._with_rare_terms(examples)
            exploded_terms = (
                examples.select("_rare_terms")
                .distinct()
                .withColumn("_term", F.explode("_rare_terms"))
            )
            grouped = lookup(
                exploded_terms, self.term_weights, ["_term"], "inner"
            ).groupBy("_rare_terms")
            lookups = (
                *lookups,
                Lookup(
                    grouped.agg(F.sum("_weight").alias("_rare_terms_effect")),
                    ["_rare_terms"],
                ),
            )
        scored = self.regression.transform(examples).drop("_terms", "_vector")
        effects = (
            F.coalesce(f"{effect_lookup.on[0]}_effect", F.lit(0.0))
            for effect_lookup in lookups
        )
        joined = lookup_all(scored, lookups, probe=examples)
        return joined.withColumn("_estimate", sum(effects, start=F.col("_estimate")))


def _feature_columns() -> list[Column]:
    """Build the terms array and the normalized company and city columns.

    The terms are the title words, sector, status and one indicator for each duration threshold the advert reaches.
    """

    def normalize(column: str) -> Column:
        return F.coalesce(normalize_name(F.col(column)), F.lit(""))

    category_terms = [
        F.concat(F.lit(f"{column}="), normalize(column))
        for column in ("sector", "status")
    ]
    days = F.when(
        F.col("active_days").between(*PLAUSIBLE_ACTIVE_DAYS), F.col("active_days")
    )
    duration_terms = [
        F.when(days >= threshold, f"days>={threshold}")
        for threshold in (1, 5, 10, 20, 28, 40, 60, 90)
    ]
    terms = F.concat(
        words(F.col("title")),
        F.array_compact(F.array(*category_terms, *duration_terms)),
    )
    return [
        terms.alias("_terms"),
        *(normalize(group).alias(f"_{group}") for group in _GROUP_COLUMNS),
    ]
