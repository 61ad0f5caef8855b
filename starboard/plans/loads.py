"""Star schema loads: individual dimensions, individual fact tables, and the end-to-end job."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.columns import alias_expressions
from starboard.functions.dates import normalize_epoch_seconds
from starboard.jobs.calendar import get_custom_calendar
from starboard.jobs.landing import ARCHIVE_STEP, load_landing
from starboard.jobs.lines import load_lines
from starboard.jobs.star import StarLoader
from starboard.jobs.validation import stage_validated, normalize_epoch_columns
from starboard.model import (
    DIM_ADVERT,
    DIM_APPLICANT,
    DIM_COMPANY,
    DIM_JOB,
    DIM_LOCATION,
    DIM_STATUS,
    DIMENSIONS,
    FACT_ADVERT,
    FACT_APPLICANT,
    FACTS,
    QUARANTINED_LINES_TABLE,
    STAGING_TABLE,
    STAR_TABLES,
    Dimension,
    Fact,
    StarTable,
)
from starboard.operators.calendar import with_date_key
from starboard.operators.facts import (
    denormalize_facts,
    with_member_keys,
    with_member_names,
)
from starboard.operators.flatten import flatten_documents, to_nested_rows
from starboard.operators.grouping import count_by_key, union_all
from starboard.operators.keys import with_dense_keys
from starboard.operators.members import union_members
from starboard.plans.rehearsal import (
    LOAD_TIME,
    SimulatedCrash,
    set_up_file_load,
    crash_before,
    working_copy,
)
from starboard.storage.scratch import materialize
from starboard.storage.warehouse import Warehouse


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job: load and archive every valid landing file. Returns the new facts, denormalized."""
    warehouse, settings = set_up_file_load(spark, data_dir)
    return _get_new_facts(warehouse, load_landing(warehouse, settings, LOAD_TIME))


def star_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two crashes of the file load, run it to completion, and report initial and final table row counts.

    The first run fails between the two fact table writes, the second before any file is
    archived. Each restart reopens the warehouse and relies only on persisted state.
    """
    warehouse, settings = set_up_file_load(spark, data_dir)
    before = {table: warehouse.read(table) for table in STAR_TABLES}

    def reopen_warehouse() -> Warehouse:
        return Warehouse(spark, warehouse.root, base=Warehouse(spark, data_dir))

    for step in (FACT_APPLICANT.name, ARCHIVE_STEP):
        with suppress(SimulatedCrash):
            load_landing(
                reopen_warehouse(), settings, LOAD_TIME, before_step=crash_before(step)
            )
    load_landing(reopen_warehouse(), settings, LOAD_TIME)

    def count_rows(table: StarTable) -> DataFrame:
        combined = (
            before[table]
            .selectExpr("true AS early")
            .union(warehouse.read(table).selectExpr("false"))
        )
        return combined.selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(early) AS rows_before",
            "count_if(NOT early) AS rows_after",
        )

    return union_all(map(count_rows, STAR_TABLES))


def staging_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table into the star schema, and count the inserted rows per load and table."""
    warehouse = working_copy(spark, data_dir)
    inserted = StarLoader(warehouse, LOAD_TIME).load(warehouse.read(STAGING_TABLE))
    # Every staged row produces a fact, so every staged load appears in the counts.
    counts = count_by_key("load_id", {table.name: df for table, df in inserted.items()})
    return counts.unpivot("load_id", None, "table_name", "rows_added")


def star_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, overwriting each load's existing facts. Returns control totals per table and load."""
    warehouse = working_copy(spark, data_dir)

    def read_facts(is_after: bool) -> DataFrame:
        return union_all(
            warehouse.read(fact).selectExpr(
                f"'{fact.name}' AS fact_table",
                "load_id",
                f"{fact.measure} AS measure",
                f"{is_after} AS is_after",
            )
            for fact in FACTS
        )

    before = read_facts(is_after=False)
    StarLoader(warehouse, LOAD_TIME, null_safe=True, replace_loads=True).load(
        warehouse.read(STAGING_TABLE)
    )
    return (
        before.union(read_facts(is_after=True))
        .groupBy("fact_table", "load_id")
        .agg(
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
            F.sum(F.when(F.col("is_after"), F.col("measure"))).alias("measure_sum"),
        )
    )


def star_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load postings, quarantining rows that exceed the declared string lengths. Returns totals per load."""
    warehouse = working_copy(spark, data_dir)
    postings = warehouse.read("postings")
    accepted, rejected = stage_validated(warehouse, flatten_documents(postings))
    inserted = StarLoader(warehouse, LOAD_TIME).load(accepted)
    return count_by_key(
        "load_id",
        {
            "n_documents": postings,
            "n_staged": union_all([accepted, rejected]),
            "n_rejected": rejected,
            "n_advert_facts": inserted[FACT_ADVERT],
            "n_applicant_facts": inserted[FACT_APPLICANT],
        },
    )


def star_load_rescaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging with millisecond or finer epochs normalized to seconds, so that their facts get a date key.

    Returns counts of normalized staged rows, inserted facts and remaining null date keys per fact table and load.
    """
    warehouse = working_copy(spark, data_dir)
    staged = warehouse.read(STAGING_TABLE)
    inserted = StarLoader(warehouse, LOAD_TIME).load(normalize_epoch_columns(staged))

    def compute_totals(fact: Fact) -> DataFrame:
        epoch = F.col(fact.staged_epoch)
        dfs_by_metric = {
            "n_rescaled": staged.filter(normalize_epoch_seconds(epoch) != epoch),
            "n_facts": inserted[fact],
            "n_undated": inserted[fact].filter(F.isnull(fact.date_key)),
        }
        return count_by_key("load_id", dfs_by_metric).select(
            F.lit(fact.name).alias("fact_table"), "*"
        )

    return union_all(map(compute_totals, FACTS))


def star_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines feed into the star schema, quarantining corrupt lines. Returns totals per load."""
    warehouse = working_copy(spark, data_dir)
    lines = warehouse.read("posting_lines")
    inserted = load_lines(lines, StarLoader(warehouse, LOAD_TIME))
    return count_by_key(
        "load_id",
        {
            "n_lines": lines,
            "n_corrupt": warehouse.read(QUARANTINED_LINES_TABLE),
            "n_advert_facts": inserted[FACT_ADVERT],
            "n_applicant_facts": inserted[FACT_APPLICANT],
        },
    )


def star_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new star schema from all postings in one run. Returns all its facts, denormalized."""
    warehouse = Warehouse.temporary(spark)
    loader = StarLoader(warehouse, LOAD_TIME, null_safe=True)
    loader.create_star()
    inserted = loader.load(to_nested_rows(Warehouse(spark, data_dir).read("postings")))
    return _get_new_facts(warehouse, inserted)


def load_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new companies from staging, using name and sector as the natural key."""
    return _load_dimension(spark, data_dir, DIM_COMPANY)


def load_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new jobs from staging, using ID and title as the natural key."""
    return _load_dimension(spark, data_dir, DIM_JOB)


def load_dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new advert statuses from staging."""
    return _load_dimension(spark, data_dir, DIM_STATUS)


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new cities from staging."""
    return _load_dimension(spark, data_dir, DIM_LOCATION)


def load_dim_advert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new adverts from staging, using ID and apply URL as the natural key."""
    return _load_dimension(spark, data_dir, DIM_ADVERT)


def load_dim_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new applicants from staging. Applicants with the same name share one dimension member."""
    return _load_dimension(spark, data_dir, DIM_APPLICANT)


def load_dims_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dimensions with null-safe matching, so that natural keys containing nulls are not duplicated."""
    warehouse = working_copy(spark, data_dir)
    inserted = StarLoader(warehouse, LOAD_TIME, null_safe=True).load(
        warehouse.read(STAGING_TABLE), DIMENSIONS
    )
    return union_members(inserted).select("dim_table", "value_1", "value_2")


def load_fact_job_advert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load advert facts from staging, dimensions first. Returns the new facts with keys and dimension attributes."""
    return _load_fact(spark, data_dir, FACT_ADVERT)


def load_fact_job_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load applicant facts from staging, dimensions first. Returns the new facts with keys and dimension attributes."""
    return _load_fact(spark, data_dir, FACT_APPLICANT)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant dimension plus new staged names, assigned consecutive surrogate keys in name order."""
    warehouse = Warehouse(spark, data_dir)
    table = warehouse.table(DIM_APPLICANT)
    key_cols = DIM_APPLICANT.natural_key
    staged = warehouse.read(STAGING_TABLE).selectExpr(
        *alias_expressions(DIM_APPLICANT.staged, key_cols)
    )
    unmatched = materialize(
        staged.distinct().join(
            table.read().select(*key_cols).distinct(), list(key_cols), "left_anti"
        )
    )
    new_members = with_dense_keys(
        unmatched, DIM_APPLICANT.key, table.highest_key(), order=key_cols
    )
    existing = table.read().select(
        DIM_APPLICANT.key, *key_cols, F.lit(False).alias("is_new")
    )
    return existing.unionByName(new_members.withColumn("is_new", F.lit(True)))


def lookup_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged row's surrogate keys in the existing dimensions, as a dry run."""
    warehouse = Warehouse(spark, data_dir)
    # Staging contains duplicates. The file row index distinguishes them, so they are also spread across tasks.
    staged = warehouse.read(STAGING_TABLE).withColumn(
        "_place", F.col("_metadata.row_index")
    )
    df = staged
    calendar = get_custom_calendar(warehouse)
    for fact in FACTS:
        df = with_date_key(df, fact.staged_epoch, fact.date_key, calendar).drop(
            fact.staged_epoch
        )
    df = df.drop(*(fact.staged_measure for fact in FACTS))
    resolved = with_member_keys(
        df, warehouse.members(), probe=staged, may_lack_many=True
    )
    return resolved.select(
        "load_id",
        *(dimension.key for dimension in DIMENSIONS),
        *(fact.date_key for fact in FACTS),
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = working_copy(spark, data_dir)
    inserted = StarLoader(warehouse, LOAD_TIME).load(
        warehouse.read(STAGING_TABLE), [dimension]
    )
    return inserted[dimension].drop("load_id")


def _load_fact(spark: SparkSession, data_dir: str, fact: Fact) -> DataFrame:
    warehouse = working_copy(spark, data_dir)
    inserted = StarLoader(warehouse, LOAD_TIME).load(
        warehouse.read(STAGING_TABLE), [fact]
    )
    denormalized = with_member_names(inserted[fact], warehouse.members(fact.dimensions))
    return denormalized.select(
        fact.key, "load_id", *fact.grain, "insert_date", *fact.labels
    )


def _get_new_facts(
    warehouse: Warehouse, inserted: Mapping[StarTable, DataFrame]
) -> DataFrame:
    return denormalize_facts(
        {fact: inserted[fact] for fact in FACTS},
        warehouse.members(),
        get_custom_calendar(warehouse),
    )
