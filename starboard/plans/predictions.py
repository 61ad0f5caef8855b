"""Machine learning queries that train on earlier data and score the remainder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.functions.dates import timestamp_ntz_literal
from starboard.jobs.calendar import open_with_standard_calendar
from starboard.learning.demand import DemandModel
from starboard.learning.identities import resolve_people
from starboard.learning.recommender import recommend
from starboard.learning.sectors import train_sector_model, with_predicted_sector
from starboard.model import DELIVERY_ORDER, DIM_APPLICANT, DIM_LOCATION, FACT_APPLICANT
from starboard.operators.flatten import flatten_advert_deliveries
from starboard.operators.grouping import last_per_group
from starboard.storage.scratch import materialize
from starboard.storage.warehouse import Warehouse


def predict_missing_sector(
    spark: SparkSession, data_dir: str, trained_before: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Predict the sector from the title for postings that have no sector, and therefore no company key.

    All postings that landed on or after ``trained_before`` are also scored, labelled or not, for model evaluation.
    """
    postings = Warehouse(spark, data_dir).read("postings")
    is_training = (
        F.isnotnull("sector")
        & (F.col("sector") != "")
        & (F.col("landed_at") < timestamp_ntz_literal(trained_before))
    )
    model = train_sector_model(postings.filter(is_training))
    holdout = postings.filter(~is_training).select(
        "load_id", "doc_no", "sector", "title"
    )
    return with_predicted_sector(holdout, model).drop("title")


def predict_applicant_count(
    spark: SparkSession, data_dir: str, trained_before: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Return predicted and actual applicant counts for adverts last delivered on or after ``trained_before``."""
    advert_cols = [
        "landed_at",
        "title",
        "company",
        "sector",
        "city",
        "active_days",
        "status",
        "n_applicants",
    ]
    deliveries = flatten_advert_deliveries(Warehouse(spark, data_dir).read("postings"))
    adverts = materialize(
        last_per_group(deliveries, ["advert_id"], DELIVERY_ORDER, advert_cols)
    )
    is_training = F.col("landed_at") < timestamp_ntz_literal(trained_before)
    model = DemandModel.train(adverts.filter(is_training))
    holdout = adverts.filter(~is_training)
    scored = (
        model.predict(holdout)
        if model
        else holdout.selectExpr("*", "double(NULL) AS predicted_applicants")
    )
    return scored.select("advert_id", "n_applicants", "predicted_applicants")


def recommend_companies(
    spark: SparkSession,
    data_dir: str,
    trained_before: datetime = datetime(2023, 7, 1),
    places: int = 5,
) -> DataFrame:
    """Recommend companies that each applicant has not yet applied to, using collaborative filtering."""
    interactions = (
        Warehouse(spark, data_dir)
        .read(FACT_APPLICANT)
        .filter(F.col("insert_date") < timestamp_ntz_literal(trained_before))
        .selectExpr("dim_applicant_id AS applicant", "dim_company_id AS company")
        .dropna()
    )
    return recommend(interactions, places).toDF(
        "dim_applicant_id", "place", "dim_company_id", "score"
    )


def resolve_applicant_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve application facts to people, merging name variants and disambiguating by age, location and time."""
    warehouse = open_with_standard_calendar(spark, data_dir)
    return resolve_people(
        warehouse.read(FACT_APPLICANT),
        warehouse.read(DIM_APPLICANT),
        warehouse.read(DIM_LOCATION),
    )
