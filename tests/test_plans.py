"""Tests for scans and shuffles in physical plans, which determine cost at scale but are not visible in results."""

from __future__ import annotations

import re

import pytest

from starboard.model import DIM_JOB, FACT_APPLICANT, STAGING_TABLE
from starboard.operators.facts import build_fact_rows
from starboard.operators.flatten import to_nested_rows
from starboard.operators.keys import with_unique_keys
from starboard.operators.members import find_new_members
from starboard.plans.catalog import QUERIES
from starboard.storage.warehouse import Warehouse
from tests.support import physical_plan


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("lookup_stored_keys", 7, 0),
        ("length_violations", 1, 1),
        ("calendar_misses", 1, 1),
        ("approx_hot_keys", 1, 1),
        ("adverts_without_applicants", 1, 1),
        ("staging_profile", 1, 2),
        ("duplicate_natural_keys", 6, 1),
        ("unused_dim_members", 8, 1),
    ],
)
def test_query_has_no_redundant_scans_or_shuffles(
    spark, awkward_dir, name, scans, shuffles
):
    plan = physical_plan(QUERIES[name](spark, awkward_dir))
    assert (
        count_operators(plan, "Scan parquet"),
        count_operators(plan, "Exchange"),
    ) == (scans, shuffles)


def test_new_members_are_hash_aggregated_first_and_keyed_without_extra_shuffle(
    spark, awkward_dir, without_broadcast
):
    star = Warehouse(spark, awkward_dir)
    plan = physical_plan(
        with_unique_keys(
            find_new_members(star.read(STAGING_TABLE), star.read(DIM_JOB), DIM_JOB),
            "key",
            0,
        )
    )
    assert read_schemas(plan) == [
        "load_id:string,id:string,title:string",
        "id:string,title:string",
    ]
    assert (
        re.search(r"^\(\d+\) (HashAggregate|Sort|Exchange)", plan, re.MULTILINE)[1]
        == "HashAggregate"
    )
    assert count_operators(plan, "Exchange") == 2


def test_fact_build_prunes_columns_and_deduplicates_with_hash_aggregate(
    spark, awkward_dir, without_broadcast
):
    star = Warehouse(spark, awkward_dir)
    plan = physical_plan(
        build_fact_rows(star.read(STAGING_TABLE), FACT_APPLICANT, star.members())
    )
    assert not any("adverts_" in schema for schema in read_schemas(plan))
    assert (
        count_operators(plan, "HashAggregate"),
        count_operators(plan, "SortAggregate"),
    ) == (2, 0)


def test_document_keys_are_resolved_before_exploding_applicants(
    spark, awkward_dir, without_broadcast
):
    star = Warehouse(spark, awkward_dir)
    plan = physical_plan(
        build_fact_rows(
            to_nested_rows(star.read("postings")), FACT_APPLICANT, star.members()
        )
    )
    before, after = plan.split("Arguments: explode(applicants")
    assert (
        count_operators(before, "SortMergeJoin"),
        count_operators(after, "SortMergeJoin"),
    ) == (3, 1)


def test_counting_applicants_prunes_nested_name_fields(spark, awkward_dir):
    [schema] = read_schemas(
        physical_plan(QUERIES["adverts_without_applicants"](spark, awkward_dir))
    )
    assert "applicants:array<struct<age:int>>" in schema


def test_calendar_bounds_are_pushed_down_to_scan(spark, awkward_dir):
    plan = physical_plan(QUERIES["approx_apply_delay_quantiles"](spark, awkward_dir))
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(applicants_applicationdate,1230768000\)",
        plan,
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert (
        count_operators(
            physical_plan(QUERIES["top_companies_per_city"](spark, awkward_dir)),
            "WindowGroupLimit",
        )
        == 2
    )
