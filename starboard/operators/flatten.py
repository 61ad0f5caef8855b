"""Flatten nested documents into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starboard.model import (
    ADVERT,
    APPLICANT,
    DELIVERY_ORDER,
    JOB_FIELDS,
    staged_column_name,
)


def flatten_documents(
    documents: DataFrame, carry: Sequence[str] = ("load_id",), keep_empty: bool = False
) -> DataFrame:
    """Return one row per applicant of each document, with the ``carry`` columns followed by the staged columns.

    Documents without applicants are dropped. With ``keep_empty`` they produce one row, and ``applicant_no``
    distinguishes that row (0) from a null array element (its 1-based position).
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    applicants = explode("applicants").alias("_index", "applicants")
    position_columns = (
        [F.coalesce(F.col("_index") + 1, F.lit(0)).alias("applicant_no")]
        if keep_empty
        else []
    )
    return documents.select(*carry, *JOB_FIELDS, "adverts", applicants).select(
        *carry,
        *position_columns,
        *JOB_FIELDS,
        *_flatten_struct_fields("adverts", ADVERT),
        *_flatten_struct_fields("applicants", APPLICANT),
    )


def to_nested_rows(documents: DataFrame) -> DataFrame:
    """Flatten documents like ``flatten_documents``, but keep ``applicants`` as an array column."""
    with_applicants = documents.filter("array_size(applicants) > 0")
    return with_applicants.select(
        "load_id", *JOB_FIELDS, *_flatten_struct_fields("adverts", ADVERT), "applicants"
    )


def is_nested(df: DataFrame) -> bool:
    return "applicants" in df.columns


def explode_applicants(df: DataFrame) -> DataFrame:
    """Explode the output of ``to_nested_rows`` to one row per applicant, preserving all other columns."""
    exploded = df.withColumn("applicants", F.explode("applicants"))
    return exploded.select("*", *_flatten_struct_fields("applicants", APPLICANT)).drop(
        "applicants"
    )


def overview_columns() -> list[Column | str]:
    """Return the columns that summarize a document: its staged job and advert columns and its applicant count."""
    return [
        *JOB_FIELDS,
        *_flatten_struct_fields("adverts", ADVERT),
        F.array_size("applicants").alias("n_applicants"),
    ]


def flatten_advert_deliveries(postings: DataFrame) -> DataFrame:
    """Return one flat row per document with a non-null advert ID. ``n_applicants`` is 0 for a null array."""
    return postings.filter(F.isnotnull("adverts.id")).selectExpr(
        "adverts.id AS advert_id",
        *DELIVERY_ORDER,
        "id AS job_id",
        "title",
        "company",
        "sector",
        "city",
        "adverts.activeDays AS active_days",
        "adverts.applyUrl AS apply_url",
        "adverts.status",
        # Take the size of a single nested field so that schema pruning skips the applicants' names.
        "coalesce(array_size(applicants.age), 0) AS n_applicants",
    )


def _flatten_struct_fields(parent: str, struct: StructType) -> list[Column]:
    return [
        F.col(f"{parent}.{name}").alias(staged_column_name(parent, name))
        for name in struct.names
    ]
