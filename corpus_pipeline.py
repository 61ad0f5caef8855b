"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's output. Intermediate results are
materialized as Parquet in shared storage, so losing an executor never forces an earlier stage to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.decontamination import drop_contaminated
from starboard.llm.jaccard_join import drop_near_duplicates
from starboard.llm.line_dedup import drop_repeated_lines
from starboard.llm.queries import (
    build_packing_manifest,
    read_table,
    train_tagger_with_holdout,
)
from starboard.llm.toxicity import drop_toxic
from starboard.storage.scratch import materialize, self_cleaning


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity tagger trained on ``labels``. Without labels, nothing is dropped."""
    return drop_toxic(
        docs, train_tagger_with_holdout(docs, read_table(spark, data_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines, drop documents left blank, and recompute ``n_chars`` if present."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Documents without words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Documents without words are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Empty text yields only the end token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@self_cleaning
def _run_stages(docs: DataFrame, data_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, data_dir))
    return final_stage(docs.sparkSession, docs, data_dir)
