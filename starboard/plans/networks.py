"""Graph queries over the star schema: company aliases, reposted jobs and applicant flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.dates import is_date_key
from starboard.functions.text import normalize_name
from starboard.jobs.calendar import open_with_standard_calendar
from starboard.model import (
    DIM_ADVERT,
    DIM_JOB,
    FACT_ADVERT,
    FACT_APPLICANT,
    STAGING_TABLE,
)
from starboard.operators.facts import with_member_names
from starboard.operators.graph import (
    connected_components,
    link_by_shared_value,
    page_rank,
)
from starboard.operators.ordering import SlicedWindow
from starboard.storage.scratch import materialize
from starboard.storage.warehouse import Warehouse


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company names that share a job ID or match after normalizing case and spacing."""
    staged = (
        Warehouse(spark, data_dir).read(STAGING_TABLE).filter("trim(company) != ''")
    )
    company_jobs = materialize(
        staged.selectExpr("company AS node", "nullif(id, '') AS job_id").distinct()
    )
    names = company_jobs.select("node").distinct()
    name_edges = link_by_shared_value(
        names.withColumn("tidy", normalize_name(F.col("node"))), ["tidy"]
    )
    job_edges = link_by_shared_value(company_jobs, ["job_id"])
    return connected_components(names, name_edges.union(job_edges)).toDF(
        "company", "group_name", "group_size"
    )


def job_repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reposted jobs by finding connected components of job IDs that share an application URL."""
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.read(FACT_ADVERT).select(DIM_JOB.key, DIM_ADVERT.key)
    enriched = with_member_names(
        facts.distinct(), warehouse.members([DIM_JOB, DIM_ADVERT]), probe=facts
    )
    job_urls = enriched.filter("job_id IS NOT NULL AND apply_url != ''").selectExpr(
        "job_id AS node", "apply_url"
    )
    edges = link_by_shared_value(materialize(job_urls.distinct()), ["apply_url"])
    jobs = (
        warehouse.read(DIM_JOB)
        .filter("id IS NOT NULL")
        .selectExpr("id AS node")
        .distinct()
    )
    return connected_components(jobs, edges).toDF("job_id", "group_id", "group_size")


def company_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Rank companies by PageRank over applicants' transitions from one company to the next."""
    applications = (
        open_with_standard_calendar(spark, data_dir)
        .read(FACT_APPLICANT)
        .selectExpr(
            "dim_applicant_id AS applicant",
            "application_date_id AS day",
            "dim_company_id AS target",
        )
        .filter(
            F.isnotnull("applicant") & F.isnotnull("target") & is_date_key(F.col("day"))
        )
        .distinct()
    )
    applicant_window = SlicedWindow.over(applications, ["applicant"], ["day", "target"])
    transitions = applicant_window.lag("target", "source").rows.filter(
        "source != target"
    )
    edges = materialize(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    scores = page_rank(
        applicant_window.rows.selectExpr("target AS node").distinct(), edges, iterations
    )
    inflows = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("inflow")
    )
    return scores.join(inflows, "node", "left").selectExpr(
        "node AS dim_company_id", "coalesce(inflow, 0) AS inflow", "score"
    )
