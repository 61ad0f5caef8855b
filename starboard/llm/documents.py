"""Helpers for building document keys and adding result columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return a null-safe struct key that sorts by ID and distinguishes documents even with null or duplicate IDs."""
    # Match the type read back from Parquet. Otherwise a join would cast the key and shuffle the documents again.
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: long, text_hash: long>")
        .alias("doc_key")
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and all columns nested in a ``row`` struct, avoiding collisions with intermediate columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unwrap_rows(
    rows: DataFrame, extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_cols``, replacing any existing columns with the same names."""
    row = F.col("row")
    for name, value in (extra_cols or {}).items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to ``text`` as an Arrow UDF and add the columns in ``schema_ddl``. Only text leaves the JVM."""
    schema = StructType.fromDDL(schema_ddl)
    results = F.arrow_udf(func, schema)("text")
    return docs.withColumns({name: results[name] for name in schema.names})


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` documents, returning ``doc_id``, ``text``, ``label`` and ``draw``.

    Documents with the lowest ``draw`` (a hash of the ID) are selected, so the sample is independent of partitioning.
    Null IDs and labels are excluded. If an ID has multiple labels or texts, the maximum of each is used.
    """
    valid_labels = labels.select(
        "doc_id", F.xxhash64("doc_id").alias("draw"), F.col(label_col).alias("label")
    ).dropna()
    # Hashes are uniform over the long range, so prefilter those far above the cutoff to avoid sending them to one task.
    fraction = (2 * max_documents + 100) / max(
        valid_labels.agg(F.approx_count_distinct("draw")).first()[0], 1
    )
    sampled_labels = (
        valid_labels.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        .groupBy("doc_id", "draw")
        .agg(F.max("label").alias("label"))
        .orderBy("draw")
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.max("text").alias("text"))
    )
