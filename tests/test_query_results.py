"""Compare the results of deterministic queries with their reference SQL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starboard.model import DIM_APPLICANT, DIMENSIONS, FACT_ADVERT, FACT_APPLICANT
from starboard.plans import (
    audits_sql,
    ingest_sql,
    loads,
    loads_sql,
    networks_sql,
    reports_sql,
    streams,
    streams_sql,
    upkeep_sql,
)
from starboard.plans.catalog import QUERIES
from tests.support import assert_matches_sql, collect_rows, run_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        loads_sql,
        streams_sql,
        audits_sql,
        upkeep_sql,
        reports_sql,
        networks_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}

NEW_MEMBERS_SQL = {
    "dim_company": loads_sql.NEW_COMPANIES,
    "dim_job": loads_sql.NEW_JOBS,
    "dim_status": loads_sql.NEW_STATUSES,
    "dim_location": loads_sql.NEW_LOCATIONS,
    "dim_advert": loads_sql.NEW_ADVERTS,
    "dim_applicant": loads_sql.NEW_APPLICANTS,
}


def assert_new_keys(result_df, table, data_dir):
    keys = [key for (key,) in collect_rows(result_df.select(table.key))]
    [(max_existing_key,)] = collect_rows(
        run_sql(f"SELECT max({table.key}) FROM {table.name}", data_dir)
    )
    assert len(set(keys)) == len(keys)
    assert min(keys) > max_existing_key


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_dimension_load_inserts_new_members_with_new_keys(spark, data_dir, dimension):
    inserted_df = QUERIES[f"load_{dimension.name}"](spark, data_dir)
    assert_matches_sql(
        inserted_df.drop(dimension.key), NEW_MEMBERS_SQL[dimension.name], data_dir
    )
    assert_new_keys(inserted_df, dimension, data_dir)


def test_streamed_members_are_inserted_once_with_new_keys(spark, data_dir):
    inserted_df = streams.stream_dim_members(spark, data_dir)
    assert_matches_sql(
        inserted_df.drop(DIM_APPLICANT.key),
        streams_sql.STREAMED_APPLICANT_NAMES,
        data_dir,
    )
    assert_new_keys(inserted_df, DIM_APPLICANT, data_dir)


@pytest.mark.parametrize(
    ("fact", "query", "sql"),
    [
        (FACT_ADVERT, loads.load_fact_job_advert, loads_sql.NEW_ADVERT_FACTS),
        (FACT_APPLICANT, loads.load_fact_job_applicant, loads_sql.NEW_APPLICANT_FACTS),
    ],
    ids=["adverts", "applicants"],
)
def test_fact_load_inserts_distinct_rows_per_load(spark, data_dir, fact, query, sql):
    inserted_df = query(spark, data_dir)
    assert_matches_sql(
        inserted_df.drop(fact.key, *(dimension.key for dimension in fact.dimensions)),
        sql,
        data_dir,
    )
    assert_new_keys(inserted_df, fact, data_dir)
    for dimension in fact.dimensions:
        assert inserted_df.filter(
            F.isnull(dimension.key) != F.isnull(dimension.labels[0])
        ).isEmpty()
