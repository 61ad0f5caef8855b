"""Queries that run the streaming jobs by replaying a full table in several micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from starboard.functions.dates import date_from_key
from starboard.model import (
    DIM_APPLICANT,
    DOCUMENT,
    FACT_ADVERT,
    FACT_APPLICANT,
    FACTS,
    QUARANTINED_LINES_TABLE,
    STAGED_LINES_TABLE,
    STAGING_TABLE,
    TEXT,
    make_struct,
)
from starboard.operators.facts import with_member_names
from starboard.operators.grouping import count_by_key, union_all
from starboard.plans.rehearsal import (
    SimulatedCrash,
    set_up_file_load,
    crash_before,
    working_copy,
)
from starboard.sources.bucket import HISTORY, LANDING
from starboard.storage.warehouse import Warehouse
from starboard.streaming.feed import NUM_DELIVERIES, simulate_deliveries
from starboard.streaming.loads import (
    FILES_PER_BATCH,
    SAVE_PROGRESS_STEP,
    load_member_stream,
    load_posting_stream,
    stage_line_stream,
    watch_landing,
)
from starboard.streaming.tracking import (
    count_daily_applications,
    pass_new_applications,
    track_advert_states,
)


def star_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing folder as a stream and return each file's final folder and fact counts."""
    warehouse, settings = set_up_file_load(spark, data_dir)
    start_versions = {fact: warehouse.table(fact).version for fact in FACTS}
    # Limit the batch size so that even a small folder is processed in several micro-batches.
    n_files = (
        Warehouse(spark, data_dir)
        .read("bucket_files")
        .filter(f"file_path LIKE '{LANDING}/%'")
        .count()
    )
    watch_landing(
        warehouse,
        settings,
        min(FILES_PER_BATCH, max(1, math.ceil(n_files / NUM_DELIVERIES))),
    )

    new_facts = {
        fact: warehouse.table(fact)
        .read_since(start_versions[fact])
        .selectExpr("load_id AS file_name")
        for fact in FACTS
    }
    load_log = warehouse.table(settings.log_table)
    load_log.declare(make_struct(file_name=TEXT, moved=BooleanType()))
    counts = count_by_key(
        "file_name",
        {
            "arrived": load_log.read().select("file_name"),
            "archived": load_log.read().filter("moved").select("file_name"),
            "n_advert_facts": new_facts[FACT_ADVERT],
            "n_applicant_facts": new_facts[FACT_APPLICANT],
        },
    )
    folder = F.when(F.col("archived") > 0, HISTORY).otherwise(LANDING)
    return counts.select(
        "file_name", folder.alias("folder"), "n_advert_facts", "n_applicant_facts"
    )


def stream_facts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream postings into an empty star schema with a simulated crash and return the denormalized application facts.

    The stream fails in its second micro-batch, after the facts are written but before Spark commits the
    checkpoint, so that batch is replayed on restart.
    """
    warehouse = Warehouse.temporary(spark)
    for batch_index, stream in enumerate(
        simulate_deliveries(Warehouse(spark, data_dir).read("postings"))
    ):
        if batch_index == 1:
            with suppress(SimulatedCrash):
                load_posting_stream(
                    stream, warehouse, before_step=crash_before(SAVE_PROGRESS_STEP)
                )
        load_posting_stream(stream, warehouse)

    fact = FACT_APPLICANT
    enriched = with_member_names(
        warehouse.read(fact), warehouse.members(fact.dimensions)
    )
    return enriched.select(
        "load_id",
        *fact.labels,
        date_from_key(F.col(fact.date_key)).alias("fulldate"),
        fact.measure,
    )


def stream_dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the applicant dimension from a stream of staged rows and return the inserted members."""
    warehouse = working_copy(spark, data_dir)
    start_version = warehouse.table(DIM_APPLICANT).version
    for stream in simulate_deliveries(
        warehouse.read(STAGING_TABLE).select("load_id", *DIM_APPLICANT.staged)
    ):
        load_member_stream(stream, warehouse, [DIM_APPLICANT])
    return (
        warehouse.table(DIM_APPLICANT)
        .read_since(start_version)
        .select(*DIM_APPLICANT.natural_key, DIM_APPLICANT.key)
    )


def stream_stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a stream of JSON lines, quarantine corrupt lines, and return per-load totals from both tables."""
    warehouse = Warehouse.temporary(spark)
    for stream in simulate_deliveries(Warehouse(spark, data_dir).read("posting_lines")):
        stage_line_stream(stream, warehouse)

    staged = warehouse.read(STAGED_LINES_TABLE).selectExpr(
        "load_id", "line_no AS staged_line", "applicants_age"
    )
    corrupt = warehouse.read(QUARANTINED_LINES_TABLE).selectExpr(
        "load_id", "line_no AS corrupt_line"
    )
    return (
        union_all([staged, corrupt])
        .groupBy("load_id")
        .agg(
            F.count("staged_line").alias("n_staged"),
            F.count_distinct("staged_line").alias("n_staged_lines"),
            F.count("corrupt_line").alias("n_corrupt"),
            F.sum("applicants_age").alias("age_sum"),
        )
    )


def stream_daily_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed application events per sector and day without dropping late data."""
    return _run_tracking_job(
        spark, data_dir, count_daily_applications, ["landed_at", "sector", "applicants"]
    )


def stream_distinct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed applications, since every delivery of an advert repeats its earlier applicants."""
    return _run_tracking_job(
        spark, data_dir, pass_new_applications, ["id", "applicants"]
    )


def stream_advert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's latest state from a stream of out-of-order deliveries."""
    return _run_tracking_job(
        spark, data_dir, track_advert_states, ["doc_no", "landed_at", *DOCUMENT.names]
    )


def _run_tracking_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Warehouse], DataFrame],
    columns: list[str],
) -> DataFrame:
    """Run ``job`` after each delivery of postings and return its output table after the final run."""
    warehouse = Warehouse.temporary(spark)
    postings = Warehouse(spark, data_dir).read("postings").select("load_id", *columns)
    return [job(stream, warehouse) for stream in simulate_deliveries(postings)][-1]
