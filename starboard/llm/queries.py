"""Queries that run each corpus operator with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.decontamination import flag_contaminated
from starboard.llm.documents import text_or_empty
from starboard.llm.jaccard_join import similarity_classes
from starboard.llm.line_dedup import dedupe_lines
from starboard.llm.masked_lm import score_documents, train_masked_model
from starboard.llm.packing import pack_pieces, tokenize_into_pieces
from starboard.llm.quality_rules import apply_quality_rules, learn_quality_rules
from starboard.llm.sharding import assign_shards, stored_size
from starboard.llm.text_statistics import COUNTS
from starboard.llm.tokens import count_tokens, load_vocabulary
from starboard.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityTagger,
    score_toxicity,
    train_tagger,
)
from starboard.storage.paths import escape_globs
from starboard.storage.scratch import materialize

N_SHARDS = 16
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_globs(f"{data_dir}/{name}.parquet"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 16 size-balanced shards that co-locates identical texts, without shuffling the text."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.md5(text_or_empty()).alias("text_md5"),
    )
    sharded = assign_shards(
        materialize(manifest), N_SHARDS, F.col("size"), F.col("text_md5")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, filter decision and first matching learned rule."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).select(
        "doc_id", *COUNTS, "base_failed", "kept", "rule"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_whole_tokens",
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and overlapping spans."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "spans")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_tagger_with_holdout(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def train_tagger_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityTagger:
    """Train a toxicity tagger, holding out a deterministic 25% of the labels for evaluation."""
    return train_tagger(docs, labels.select("doc_id", "toxic").filter(~_is_held_out()))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing the token IDs with a checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(
        docs, load_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")
