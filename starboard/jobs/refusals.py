"""Report validation errors in rejected files and recover their valid documents.

Both operations stream documents from each file, so they support files of any size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.model import DOCUMENT
from starboard.sources import delivery_tasks
from starboard.sources.documents import OK, validate_listed_files, read_deliveries
from starboard.sources.files import (
    LISTING_COLUMNS,
    checksum_files,
    list_files,
    resolve_folder,
    map_files,
    write_noop,
    prepare_move_folders,
)
from starboard.storage.scratch import materialize


def find_rejected_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return validation results for files that a load would reject, materialized so they survive file moves."""
    return materialize(
        validate_listed_files(list_files(spark, landing_dir), landing_dir).filter(
            F.col("verdict") != OK
        )
    )


def find_validation_errors(rejected_df: DataFrame, landing_dir: str) -> DataFrame:
    """Return one row per value that violates the schema, and one per file that is not valid JSON."""
    task = partial(
        delivery_tasks.list_faults,
        resolve_folder(rejected_df.sparkSession, landing_dir),
        DOCUMENT,
    )
    schema = "file_name string, doc_no bigint, field_path string, problem string, found_type string, message string"
    return map_files(rejected_df.select("file_name", "verdict", "reason"), task, schema)


def salvage_files(
    spark: SparkSession, landing_dir: str, rejected_dir: str
) -> DataFrame:
    """Move each rejected file to ``rejected_dir`` and replace it with a verbatim copy of its valid documents.

    Returns a per-file report built by rereading both folders: ``n_found`` (complete objects), ``n_saved`` (recovered
    documents), ``n_applicants`` (applicants in those documents) and the ``sha256`` of the original file.
    """
    rejected_df = find_rejected_files(spark, landing_dir).select(*LISTING_COLUMNS)
    source, target = prepare_move_folders(spark, landing_dir, rejected_dir)
    write_noop(
        map_files(
            rejected_df,
            partial(delivery_tasks.salvage, source, target, DOCUMENT),
            "file_name string",
        )
    )

    object_counts_df = map_files(
        rejected_df,
        partial(delivery_tasks.count_objects, target),
        "file_name string, n_found bigint",
    )
    replacements_df = list_files(spark, landing_dir).join(
        rejected_df, "file_name", "left_semi"
    )
    recovered_counts_df = (
        read_deliveries(replacements_df, landing_dir)
        .select("file_name", F.explode("documents.applicants").alias("applicants"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_saved"),
            F.sum(F.array_size("applicants")).alias("n_applicants"),
        )
    )
    checksums_df = checksum_files(rejected_df, rejected_dir).select(
        "file_name", "sha256"
    )
    return (
        object_counts_df.join(recovered_counts_df.hint("merge"), "file_name", "left")
        .fillna(0)
        .join(checksums_df.hint("merge"), "file_name")
    )
