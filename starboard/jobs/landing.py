"""File load job: stage files from the landing folder, load the star schema, and archive the loaded files.

A run first persists a snapshot of its input, and every later step reads that snapshot using the run's
batch number. The run is complete once the batch is committed to the load log. A restart therefore resumes
with the same batch number and files and skips completed writes, while files that arrived in the meantime
are left for the next run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import timestamp_ntz_literal
from starboard.jobs.star import StarLoader, log_step, utc_now
from starboard.jobs.validation import stage_validated, normalize_epoch_columns
from starboard.model import STAGING_TABLE, STAR_TABLES, StarTable
from starboard.operators.flatten import flatten_documents, to_nested_rows
from starboard.session import run_concurrently
from starboard.sources.database import DatabaseTable
from starboard.sources.documents import (
    OK,
    get_valid_documents,
    get_file_results,
    read_deliveries,
    explode_documents,
)
from starboard.sources.files import LISTING_COLUMNS, list_files, with_move_status
from starboard.storage.table import Batch, Table
from starboard.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB_NAME = "file-load"
ARCHIVE_STEP = "archive"


@dataclass(frozen=True)
class LoadSettings:
    """Paths, auxiliary table names and options for a file load.

    Attributes:
        overlong_table: if set, rows that exceed the text length limits are written here instead of being loaded.
        database: if set, this SQL database table is also overwritten with the staged rows.
        rescale_times: convert epoch timestamps exported in milliseconds or finer units to seconds.
        null_safe: store a natural key that contains a null only once, rather than once per load.
        replace_loads: replace facts loaded from earlier files with the same name instead of appending to them.
    """

    landing: str
    history: str
    staging_table: str = STAGING_TABLE
    received_table: str = "received_documents"
    quarantine_table: str = "quarantined_files"
    log_table: str = "load_log"
    overlong_table: str | None = None
    database: DatabaseTable | None = None
    rescale_times: bool = False
    null_safe: bool = False
    replace_loads: bool = False


def load_landing(
    warehouse: Warehouse,
    settings: LoadSettings,
    load_time: datetime | None = None,
    before_step: Callable[[str], None] = log_step,
) -> dict[StarTable, DataFrame]:
    """Resume an interrupted run, or else load all pending files. Returns the rows inserted into each table."""
    run = LoadRun.unfinished(warehouse, settings) or LoadRun.start(
        warehouse, settings, list_files(warehouse.spark, settings.landing), load_time
    )
    return run.complete(before_step)


def quarantine_files(table: Table, file_results_df: DataFrame) -> None:
    """Log every rejected file, and append those not yet quarantined with their verdict, reason and content."""
    rejected_df = file_results_df.filter(F.col("verdict") != OK).select(
        *LISTING_COLUMNS, "verdict", "reason", "content"
    )
    n_rejected = 0
    for row in (
        rejected_df.select("verdict", "file_name", "reason")
        .hint("rebalance")
        .toLocalIterator()
    ):
        log.warning("skipping %s file %r: %s", *row)
        n_rejected += 1
    if not n_rejected:
        table.declare(rejected_df.schema)
        return
    if not table.is_new:
        rejected_df = rejected_df.join(table.read(), list(LISTING_COLUMNS), "left_anti")
    with table.one_step():
        table.declare(rejected_df.schema)
        table.append(rejected_df)


@dataclass(frozen=True)
class LoadRun:
    """A single load run over a fixed set of files. Each step is idempotent."""

    warehouse: Warehouse
    settings: LoadSettings
    batch: Batch
    load_time: datetime
    received: DataFrame

    @classmethod
    def unfinished(cls, warehouse: Warehouse, settings: LoadSettings) -> LoadRun | None:
        """Restore the incomplete run from persisted state, or return None if there is none."""
        batch = warehouse.table(settings.log_table).next_batch(JOB_NAME)
        table = warehouse.table(settings.received_table)
        if not table.holds(batch):
            return None
        load_time = datetime.fromisoformat(table.version.notes["load_time"])
        return cls(warehouse, settings, batch, load_time, table.read_batch(batch))

    @classmethod
    def start(
        cls,
        warehouse: Warehouse,
        settings: LoadSettings,
        listing_df: DataFrame,
        load_time: datetime | None = None,
    ) -> LoadRun:
        """Parse the listed landing files and persist them as the next run. Raises if a run is still incomplete."""
        batch = warehouse.table(settings.log_table).next_batch(JOB_NAME)
        table = warehouse.table(settings.received_table)
        if table.holds(batch):
            raise RuntimeError(
                f"run {batch.number} of the file load has not been completed"
            )
        load_time = load_time or utc_now()
        # Even a huge file is streamed by a single task, so rebalance its documents for downstream parallelism.
        documents_df = explode_documents(
            read_deliveries(listing_df, settings.landing)
        ).hint("rebalance")
        received_df = table.replace(
            documents_df, batch, {"load_time": load_time.isoformat()}
        )
        return cls(warehouse, settings, batch, load_time, received_df)

    def complete(
        self, before_step: Callable[[str], None] = log_step
    ) -> dict[StarTable, DataFrame]:
        """Run all steps in order. A failed write aborts the run before any file is moved."""
        warehouse = self.warehouse
        settings = self.settings
        staged_df = self.stage()
        if staged_df.isEmpty():
            inserted_by_table = {
                table: warehouse.table(table).read([]) for table in STAR_TABLES
            }
        else:
            loader = StarLoader(
                warehouse,
                self.load_time,
                self.batch,
                settings.null_safe,
                settings.replace_loads,
                before_step,
            )
            is_passthrough = (
                not settings.rescale_times and settings.overlong_table is None
            )
            inserted_by_table = loader.load(
                to_nested_rows(get_valid_documents(self.received))
                if is_passthrough
                else staged_df
            )

        before_step(ARCHIVE_STEP)
        file_results_df = get_file_results(self.received).drop("reason", "content")
        log_df = with_move_status(
            file_results_df, settings.landing, settings.history, F.col("verdict") == OK
        )
        log_df = log_df.withColumn("insert_date", timestamp_ntz_literal(self.load_time))
        warehouse.table(settings.log_table).append(log_df.hint("rebalance"), self.batch)
        return inserted_by_table

    def stage(self) -> DataFrame:
        """Quarantine invalid files and overwrite the staging table with rows from the valid ones."""
        quarantine_table = self.warehouse.table(self.settings.quarantine_table)
        staged_df, _ = run_concurrently(
            self.warehouse.spark,
            self._replace_staging,
            lambda: quarantine_files(quarantine_table, get_file_results(self.received)),
        )
        if self.settings.database:
            self.settings.database.overwrite(staged_df)
        return staged_df

    def _replace_staging(self) -> DataFrame:
        flattened_df = flatten_documents(get_valid_documents(self.received))
        if self.settings.rescale_times:
            flattened_df = normalize_epoch_columns(flattened_df)
        staging_table = self.settings.staging_table
        overlong_table = self.settings.overlong_table
        if overlong_table is None:
            return self.warehouse.table(staging_table).replace(flattened_df, self.batch)
        valid_df, _ = stage_validated(
            self.warehouse, flattened_df, staging_table, overlong_table, self.batch
        )
        return valid_df
