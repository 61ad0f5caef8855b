"""Tests for distinct counts with rollup subtotals. All test data is synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starboard.operators.grouping import rollup_distinct_counts, rollup_with_depth
from starboard.plans.reports import applications_rollup
from tests.support import assert_same_rows, make_df, physical_plan, collect_rows
from tests.test_volumes import get_operator_input_columns


def make_rows_with_duplicates() -> list[tuple]:
    rng = random.Random(1)
    choices = (
        [None, "", "a", "A"],
        [None, 2020, 2021],
        [None, 1, 2],
        [None, *range(40)],
        [None, 0, 1, 2**63 - 1],
    )
    return [tuple(map(rng.choice, choices)) for _ in range(300)] * 2


@pytest.mark.parametrize(
    "values",
    [make_rows_with_duplicates(), [(None,) * 5], []],
    ids=["crowded", "all null", "empty"],
)
def test_distinct_counts_match_standard_rollup(spark, values):
    df = make_df(
        spark, values, "sector string, year int, month int, person long, job long"
    )
    levels = ["sector", "year", "month"]
    actual_df = rollup_distinct_counts(
        df, levels, "n", {"people": "person", "jobs": "job"}
    )
    aggregates = (
        F.count("*").alias("n"),
        F.count_distinct("person").alias("people"),
        F.count_distinct("job").alias("jobs"),
    )
    expected_df = rollup_with_depth(df, levels, *aggregates)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_applicants_and_jobs_are_counted_before_rollup_expands_rows(spark, awkward_dir):
    shuffles = get_operator_input_columns(
        "Exchange", physical_plan(applications_rollup(spark, awkward_dir))
    )
    rollup_shuffles = [
        columns for columns in shuffles if "spark_grouping_id" in columns
    ]
    assert len(rollup_shuffles) == 1
    assert not rollup_shuffles[0] & {"dim_applicant_id", "dim_job_id", "_value"}
