"""Business reports over the star schema.

The fact tables record every delivery, so reports deduplicate them first: an *application* is
a distinct combination of the application fact's keys and age, and an *advert* is its latest fact row.
Window functions run only over aggregates whose partition size is bounded by the calendar or the age range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.functions.dates import CALENDAR_DAYS, date_from_key, is_date_key
from starboard.jobs.calendar import open_with_standard_calendar
from starboard.model import (
    DELIVERY_ORDER,
    DIM_COMPANY,
    DIM_JOB,
    DIM_LOCATION,
    DIM_STATUS,
    FACT_ADVERT,
    FACT_APPLICANT,
    PLAUSIBLE_ACTIVE_DAYS,
    PLAUSIBLE_AGES,
    Dimension,
)
from starboard.operators.as_of import join_as_of
from starboard.operators.calendar import build_calendar
from starboard.operators.facts import with_member_names
from starboard.operators.flatten import flatten_advert_deliveries
from starboard.operators.grouping import (
    count_by_key,
    last_per_group,
    rollup_distinct_counts,
)
from starboard.storage.warehouse import Warehouse


def applications_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications, applicants and jobs by sector, year and month, with subtotals and a grand total.

    ``depth`` is the number of columns that are not rolled up, which distinguishes subtotals from nulls in the data.
    """
    application_date = date_from_key(F.col("application_date_id"))
    rollup_cols = ["company_sector", "year", "month"]
    applications = _read_applications(
        open_with_standard_calendar(spark, data_dir), DIM_COMPANY
    ).withColumns(
        {"year": F.year(application_date), "month": F.month(application_date)}
    )
    return rollup_distinct_counts(
        applications,
        rollup_cols,
        total="n_applications",
        distinct={"n_applicants": "dim_applicant_id", "n_jobs": "dim_job_id"},
    )


def advert_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advert counts and mean active days for every combination of latest status, city and year.

    ``rolled_up`` is a bitmask: 4 for status, 2 for city and 1 for year. The mean excludes implausible durations.
    """
    valid_days = F.when(
        F.col("active_days").between(*PLAUSIBLE_ACTIVE_DAYS), F.col("active_days")
    )
    year = F.year(date_from_key(F.col("publication_date_id")))
    pre_aggregated = (
        _read_latest_adverts(
            open_with_standard_calendar(spark, data_dir), DIM_STATUS, DIM_LOCATION
        )
        .groupBy("status", "city", year.alias("year"))
        .agg(
            F.count("*").alias("n_adverts"),
            F.count(valid_days).alias("n_timed"),
            F.sum(valid_days).alias("days"),
        )
    )
    cube = pre_aggregated.cube("status", "city", "year").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_adverts").alias("n_adverts"),
        F.sum("n_timed").alias("n_timed"),
        F.try_divide(F.sum("days"), F.sum("n_timed")).alias("avg_active_days"),
    )
    return cube.select(
        "rolled_up", "status", "city", "year", "n_adverts", "n_timed", "avg_active_days"
    )


def top_companies_per_city(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top companies in each city by application count, with their share of the city total."""
    counts = (
        _read_applications(Warehouse(spark, data_dir), DIM_COMPANY, DIM_LOCATION)
        .filter("city IS NOT NULL AND company_name IS NOT NULL")
        .groupBy("city", "company_name")
        .agg(F.count("*").alias("n_applications"))
    )
    # Spark applies the top-N limit within each task before the shuffle, avoiding a full sort of large cities.
    rank_window = Window.partitionBy("city").orderBy(
        F.desc("n_applications"), "company_name"
    )
    top_companies = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )
    totals = counts.groupBy("city").agg(F.sum("n_applications").alias("city_total"))
    return top_companies.join(totals, "city").selectExpr(
        "city",
        "place",
        "company_name",
        "n_applications",
        "n_applications / city_total AS city_share",
    )


def job_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advert count, application count and days to first application per job ID, across its titles."""
    warehouse = open_with_standard_calendar(spark, data_dir)

    def aggregate_by_job(
        facts: DataFrame, date_key: str, item: Column, count_alias: str, date_alias: str
    ) -> DataFrame:
        return (
            with_member_names(
                facts.select(DIM_JOB.key, date_key, item.alias("item")),
                warehouse.members([DIM_JOB]),
            )
            .filter("job_id IS NOT NULL")
            .groupBy("job_id")
            .agg(
                F.count_distinct("item").alias(count_alias),
                F.min(date_from_key(F.col(date_key))).alias(date_alias),
            )
        )

    advert_key = F.col("dim_advert_id")
    application_key = F.struct("application_date_id", "dim_applicant_id", "age")
    advert_stats = aggregate_by_job(
        warehouse.read(FACT_ADVERT),
        FACT_ADVERT.date_key,
        advert_key,
        "n_adverts",
        "first_published",
    )
    application_stats = aggregate_by_job(
        warehouse.read(FACT_APPLICANT),
        FACT_APPLICANT.date_key,
        application_key,
        "n_applications",
        "first_applied",
    )
    return advert_stats.join(application_stats, "job_id", "full").selectExpr(
        "job_id",
        "coalesce(n_adverts, 0) AS n_adverts",
        "coalesce(n_applications, 0) AS n_applications",
        "first_published",
        "first_applied",
        "datediff(first_applied, first_published) AS days_to_first",
    )


def applicant_ages_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of plausible ages per sector from a histogram."""
    age = F.when(F.col("age").between(*PLAUSIBLE_AGES), F.col("age"))
    histogram = (
        _read_applications(Warehouse(spark, data_dir), DIM_COMPANY)
        .groupBy("company_sector", age.alias("age"))
        .count()
    )
    n_valid_ages = F.expr("sum(if(age IS NULL, 0, count))")
    moments = histogram.groupBy("company_sector").agg(
        F.sum("count").alias("n_applications"),
        n_valid_ages.alias("n_aged"),
        F.try_divide(F.expr("sum(age * count)"), n_valid_ages).alias("mean_age"),
        F.try_divide(F.expr("sum(age * age * count)"), n_valid_ages).alias(
            "mean_square"
        ),
        F.percentile("age", [0.25, 0.5, 0.75], frequency=F.col("count")).alias(
            "quartiles"
        ),
    )
    return moments.selectExpr(
        "* EXCEPT (mean_square, quartiles)",
        "sqrt(abs(mean_square - mean_age * mean_age)) AS stddev_age",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
    )


def daily_open_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open adverts per sector and day.

    To avoid exploding adverts into one row per day, each emits +1 when it opens and -1 when it closes.
    Only the sector's running total is forward-filled between those events.
    """
    deltas = (
        _read_latest_adverts(open_with_standard_calendar(spark, data_dir), DIM_COMPANY)
        .filter(is_date_key(F.col("publication_date_id")) & (F.col("active_days") >= 1))
        .selectExpr(
            "company_sector",
            f"stack(2, publication_date_id, 1, least(publication_date_id + active_days, {CALENDAR_DAYS + 1}), -1)"
            " AS (day, step)",
        )
        .groupBy("company_sector", "day")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("n_opened"),
        )
    )
    day_window = Window.partitionBy("company_sector").orderBy("day")
    return (
        deltas.withColumns(
            {
                "n_open": F.sum("change").over(day_window),
                "until": F.lead("day").over(day_window),
            }
        )
        .filter("n_open > 0")
        .withColumn("date_key", F.explode(F.sequence("day", F.col("until") - 1)))
        .select(
            "company_sector",
            date_from_key(F.col("date_key")).alias("fulldate"),
            "n_open",
            F.expr("if(date_key = day, n_opened, 0)").alias("n_opened"),
        )
    )


def weekly_application_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly applications per sector, zero-filled, with week-over-week change and a 4-week moving average."""
    week = F.trunc(date_from_key(F.col("application_date_id")), "week")
    week_window = Window.partitionBy("company_sector").orderBy("week_start")
    weekly_counts = (
        _read_applications(open_with_standard_calendar(spark, data_dir), DIM_COMPANY)
        .filter(is_date_key(F.col("application_date_id")))
        .groupBy("company_sector", week.alias("week_start"))
        .count()
        .withColumn(
            "days_to_next",
            F.datediff(F.lead("week_start").over(week_window), "week_start"),
        )
    )
    all_weeks = weekly_counts.selectExpr(
        "*", "explode(sequence(0, coalesce(days_to_next - 7, 0), 7)) AS days"
    ).selectExpr(
        "company_sector",
        "date_add(week_start, days) AS week_start",
        "if(days = 0, count, 0) AS n_applications",
    )
    return all_weeks.withColumns(
        {
            "week_change": F.col("n_applications")
            - F.lag("n_applications").over(week_window),
            "mean_4_weeks": F.avg("n_applications").over(
                week_window.rowsBetween(-3, Window.currentRow)
            ),
        }
    )


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with zero-filled daily counts of published adverts and applications.

    This supports seasonality analysis by weekday, week number, month or day of the year.
    """
    warehouse = open_with_standard_calendar(spark, data_dir)
    counts = count_by_key(
        "dim_date_id",
        {
            "n_adverts": _read_latest_adverts(warehouse).selectExpr(
                "publication_date_id AS dim_date_id"
            ),
            "n_applications": _read_applications(warehouse).selectExpr(
                "application_date_id AS dim_date_id"
            ),
        },
    )
    return (
        build_calendar(spark)
        .join(counts, "dim_date_id", "left")
        .fillna(0, ["n_adverts", "n_applications"])
    )


def attribute_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each application fact to its job's latest advert as of the application date.

    Application facts have no advert key, so the advert is inferred with an as-of join.
    """
    warehouse = open_with_standard_calendar(spark, data_dir)
    adverts = warehouse.read(FACT_ADVERT).filter("dim_advert_id IS NOT NULL")
    latest_per_day = last_per_group(
        adverts,
        ["dim_job_id", "publication_date_id"],
        [FACT_ADVERT.key],
        ["dim_advert_id", "active_days"],
    ).withColumn("day", F.col("publication_date_id"))
    applications = warehouse.read(FACT_APPLICANT).selectExpr(
        FACT_APPLICANT.key, "dim_job_id", "application_date_id AS day"
    )
    return join_as_of(applications, latest_per_day, "dim_job_id", "day").selectExpr(
        FACT_APPLICANT.key,
        "dim_advert_id",
        "int(day - publication_date_id) AS days_after",
        "day - publication_date_id < active_days AS while_open",
    )


def applicant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly applicant retention, with cohorts defined by the month of first application."""
    date_key = F.col("application_date_id")
    # collect_set is bounded at 360 months per applicant, regardless of the number of applications.
    active_months = (
        open_with_standard_calendar(spark, data_dir)
        .read(FACT_APPLICANT)
        .filter(F.isnotnull("dim_applicant_id") & is_date_key(date_key))
        .groupBy("dim_applicant_id")
        .agg(F.collect_set(F.trunc(date_from_key(date_key), "month")).alias("months"))
    )
    activity = (
        active_months.withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n_active"))
    )
    # Every applicant is active in their first month, so max(n_active) equals the cohort size.
    return activity.selectExpr(
        "cohort_month",
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS months_later",
        "n_active",
        "max(n_active) OVER (PARTITION BY cohort_month) AS cohort_size",
    ).withColumn("active_share", F.col("n_active") / F.col("cohort_size"))


def adverts_without_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each advert that never had an applicant.

    Flattening drops these adverts, so they are missing from the star schema.
    """
    adverts = last_per_group(
        flatten_advert_deliveries(Warehouse(spark, data_dir).read("postings")),
        ["advert_id"],
        DELIVERY_ORDER,
        ["job_id", "title", "company", "status", "active_days"],
        [
            F.count("*").alias("n_documents"),
            F.max("n_applicants").alias("most_applicants"),
        ],
    )
    return adverts.filter("most_applicants = 0").drop("most_applicants")


def _read_applications(warehouse: Warehouse, *dimensions: Dimension) -> DataFrame:
    facts = warehouse.read(FACT_APPLICANT).select(*FACT_APPLICANT.grain)
    return with_member_names(
        facts.distinct(), warehouse.members(dimensions), probe=facts
    )


def _read_latest_adverts(warehouse: Warehouse, *dimensions: Dimension) -> DataFrame:
    facts = warehouse.read(FACT_ADVERT).filter("dim_advert_id IS NOT NULL")
    value_cols = [
        *(dimension.key for dimension in dimensions),
        "publication_date_id",
        "active_days",
    ]
    latest = last_per_group(facts, ["dim_advert_id"], [FACT_ADVERT.key], value_cols)
    return with_member_names(latest, warehouse.members(dimensions), probe=facts)
