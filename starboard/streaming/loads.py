"""Streaming loads for landed files, JSON lines, parsed postings and staged rows.

All dimension lookups are null-safe. Otherwise, many small batches would fill the dimensions with duplicates
of members whose natural key contains a null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.jobs.landing import LoadRun, LoadSettings
from starboard.jobs.star import StarLoader, log_step
from starboard.model import (
    DIMENSIONS,
    QUARANTINED_LINES_TABLE,
    STAGED_LINES_TABLE,
    STAGING_TABLE,
    Dimension,
)
from starboard.operators.flatten import flatten_documents
from starboard.operators.ordering import with_global_row_number
from starboard.operators.sizes import repeated_lookups
from starboard.session import run_concurrently
from starboard.sources.documents import get_corrupt_lines, parse_lines
from starboard.sources.files import (
    LISTING_COLUMNS,
    list_files,
    stream_listing,
    file_stream_conf,
)
from starboard.storage.scratch import materialize_with_metric
from starboard.storage.table import Batch
from starboard.storage.warehouse import Warehouse
from starboard.streaming.runner import process_available_batches

FILES_PER_BATCH = 10_000
SAVE_PROGRESS_STEP = "save progress"


def watch_landing(
    warehouse: Warehouse, settings: LoadSettings, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Load and archive pending files in batches of bounded size, until no new files remain.

    Each batch is a resumable ``LoadRun``. Spark's file source never returns a path twice and skips some file
    names, so a final pass loads any remaining files that are not quarantined.
    """
    spark, settings = warehouse.spark, replace(settings, null_safe=True)
    if unfinished_run := LoadRun.unfinished(warehouse, settings):
        unfinished_run.complete()

    def load_batch(listing: DataFrame, _: Batch | None = None) -> None:
        with repeated_lookups(spark):
            LoadRun.start(warehouse, settings, listing).complete()

    with file_stream_conf(spark):
        process_available_batches(
            stream_listing(spark, settings.landing, files_per_batch),
            warehouse,
            "landing",
            load_batch,
        )

    remaining_files = list_files(spark, settings.landing)
    quarantine = warehouse.table(settings.quarantine_table)
    if not quarantine.is_new:
        remaining_files = remaining_files.join(
            quarantine.read(), list(LISTING_COLUMNS), "left_anti"
        )
    remaining_files, n_files = materialize_with_metric(remaining_files, F.count("*"))
    if n_files > files_per_batch:
        numbered_files = with_global_row_number(remaining_files, ["file_name"], "place")
        for start in range(1, n_files + 1, files_per_batch):
            load_batch(
                numbered_files.filter(
                    F.col("place").between(start, start + files_per_batch - 1)
                )
            )
    elif n_files:
        load_batch(remaining_files)


def load_posting_stream(
    postings: DataFrame,
    warehouse: Warehouse,
    before_step: Callable[[str], None] = log_step,
) -> None:
    """Load a stream of parsed postings into the star schema.

    Facts are deduplicated per load, so a load must not be split across micro-batches.
    """

    def load_batch(documents: DataFrame, batch: Batch) -> None:
        staged = warehouse.table(STAGING_TABLE).replace(
            flatten_documents(documents), batch
        )
        StarLoader(
            warehouse, batch=batch, null_safe=True, before_step=before_step
        ).load(staged)
        before_step(SAVE_PROGRESS_STEP)

    process_available_batches(postings, warehouse, "postings", load_batch)


def load_member_stream(
    staged: DataFrame,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Update dimensions from a stream of staged rows. The dimension tables are the only state."""

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        StarLoader(warehouse, batch=batch, null_safe=True).load(batch_df, dimensions)

    process_available_batches(staged, warehouse, "members", load_batch)


def stage_line_stream(lines: DataFrame, warehouse: Warehouse) -> None:
    """Flatten a stream of JSON lines into ``staged_lines``, and write corrupt lines to ``quarantined_lines``."""

    def write_batch(parsed: DataFrame, batch: Batch) -> None:
        # Persist so that both writes share one parse. A corrupt line has no applicants, so it yields no staged row.
        parsed.persist()
        staged = flatten_documents(parsed, carry=["load_id", "line_no"])
        try:
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.table(STAGED_LINES_TABLE).append(staged, batch),
                lambda: warehouse.table(QUARANTINED_LINES_TABLE).append(
                    get_corrupt_lines(parsed), batch
                ),
            )
        finally:
            parsed.unpersist()

    process_available_batches(parse_lines(lines), warehouse, "lines", write_batch)
