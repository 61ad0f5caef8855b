"""Tests for the lookup results and shuffles of a large dry run. All data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.operators import lookup
from starboard.operators.lookup import Lookup, lookup_all
from starboard.plans.loads import lookup_stored_keys
from starboard.plans.loads_sql import LOOKUP_STORED_KEYS
from starboard.session import configured
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)
from tests.test_volumes import get_operator_input_columns


@pytest.fixture(scope="module")
def screened(spark) -> tuple[DataFrame, str, DataFrame]:
    """Return a prefiltered lookup, its physical plan and the expected result from plain joins.

    The data includes null keys, a hot key, duplicate rows and duplicate lookup keys.
    """
    key_exprs = (
        "string(nullif(id div 2, 5)) AS name",
        "string(if(id < 12000, 7, nullif(id div 4, 4000))) AS firm",
    )
    df = spark.range(60_000).selectExpr(*key_exprs, "id % 3 AS state")
    people = spark.range(12_000).selectExpr(
        "string(nullif(id div 2 * 10, 20)) AS name", "id AS person_key"
    )
    firms = spark.range(28_000).selectExpr(
        "string(nullif(id div 2, 9)) AS firm", "id AS firm_key"
    )
    states = spark.range(2).selectExpr("id AS state", "id AS state_key")
    lookups = [
        Lookup(firms, ["firm"], may_lack_many=True, is_parent=True),
        Lookup(states, ["state"], may_lack_many=True),
        Lookup(people, ["name"], may_lack_many=True),
    ]
    expected = (
        df.join(people, "name", "left")
        .join(firms, "firm", "left")
        .join(states, "state", "left")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "48k"}):
        result = lookup_all(df, lookups).select(expected.columns)
        return result, physical_plan(result), expected


def test_prefiltering_preserves_null_keys_and_duplicates(screened):
    result, _, expected = screened
    assert_same_rows(collect_rows(result), collect_rows(expected))


def test_rows_are_prefiltered_before_joining_or_salting(screened):
    _, plan, _ = screened
    filter_inputs = [
        columns
        for columns in get_operator_input_columns("Filter", plan)
        if {"_bits", "firm"} <= columns
    ]
    assert len(filter_inputs) == 2
    assert not any(
        re.match("state_key|_salt", column)
        for columns in filter_inputs
        for column in columns
    )


def test_parent_text_columns_are_dropped_before_child_rows_are_shuffled(screened):
    _, plan, _ = screened
    assert not any(
        {"firm", "person_key"} <= columns
        for columns in get_operator_input_columns("Exchange", plan)
    )


def test_unfiltered_rows_are_shuffled_twice_without_document_text_columns(
    spark, awkward_dir, without_broadcast
):
    result = lookup_stored_keys(spark, awkward_dir)
    shuffles = [
        columns
        for columns in get_operator_input_columns("Exchange", physical_plan(result))
        if "load_id" in columns
    ]
    assert len(shuffles) == 2
    assert not any(
        columns & {"company", "title", "adverts_applyurl"} for columns in shuffles
    )
    assert_matches_sql(result, LOOKUP_STORED_KEYS, awkward_dir)


def test_document_hash_collisions_are_resolved_by_text_columns(
    spark, awkward_dir, without_broadcast, monkeypatch
):
    monkeypatch.setattr(
        lookup, "_parent_hash", lambda columns: F.xxhash64(*columns) % 5
    )
    assert_matches_sql(
        lookup_stored_keys(spark, awkward_dir), LOOKUP_STORED_KEYS, awkward_dir
    )
