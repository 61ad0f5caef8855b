"""Tests for star schema loads: loading several files in one run must match loading them sequentially."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starboard.jobs.calendar import add_days, get_custom_calendar
from starboard.jobs.star import StarLoader
from starboard.model import (
    CALENDAR_TABLE,
    DIMENSIONS,
    FACT_ADVERT,
    FACT_APPLICANT,
    FACTS,
    SCHEMAS,
    STAGING_TABLE,
)
from starboard.operators import lookup
from starboard.operators.calendar import build_calendar
from starboard.operators.facts import denormalize_facts
from starboard.plans.reports import advert_cube
from starboard.storage.warehouse import Warehouse
from tests.support import assert_same_rows, files_read, make_df, collect_rows

LOADS = ["load 1.json", "load 2.json", "load 7.json"]


def load_and_collect(spark, data_dir, runs, **options) -> list[tuple]:
    """Run the loads and return all members and facts, omitting surrogate keys as they depend on load batching."""
    star = Warehouse(spark, data_dir).working_copy()
    for load_ids in runs:
        StarLoader(star, datetime(2025, 1, 1), **options).load(
            star.read(STAGING_TABLE).filter(F.col("load_id").isin(load_ids))
        )
    members = [
        (dim.name, *row)
        for dim in DIMENSIONS
        for row in collect_rows(star.read(dim).drop(dim.key))
    ]
    return members + collect_rows(
        denormalize_facts({fact: star.read(fact) for fact in FACTS}, star.members())
    )


def test_single_run_matches_sequential_loads(spark, awkward_dir):
    assert_same_rows(
        load_and_collect(spark, awkward_dir, [LOADS]),
        load_and_collect(spark, awkward_dir, [[load_id] for load_id in LOADS]),
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_small_load_gives_same_result_with_large_dimensions(
    spark, awkward_dir, monkeypatch, null_safe
):
    expected = load_and_collect(spark, awkward_dir, [LOADS], null_safe=null_safe)
    surrogate_keys = {dimension.key for dimension in DIMENSIONS}
    monkeypatch.setattr(
        lookup, "is_small", lambda df, pieces=1: df.columns[0] not in surrogate_keys
    )
    assert_same_rows(
        load_and_collect(spark, awkward_dir, [LOADS], null_safe=null_safe), expected
    )


def test_replaying_one_load_leaves_most_files_unchanged(spark, warehouse, uncoalesced):
    rows = [
        {"load_id": f"load {n % 37 if n % 3 else 'hot'}", "applicants_age": n}
        for n in range(6000)
    ]
    staging_df = make_df(spark, rows, SCHEMAS[STAGING_TABLE])
    fact = FACT_APPLICANT
    StarLoader(warehouse).load(staging_df, [fact])
    files = files_read(warehouse.read(fact))
    assert (
        len(files) == 8
        and len(files_read(warehouse.read(fact).filter("load_id = 'load hot'"))) >= 3
    )

    StarLoader(warehouse, replace_loads=True).load(
        staging_df.filter("load_id = 'load 20'"), [fact]
    )
    assert len(files & files_read(warehouse.read(fact))) >= 6
    assert sorted(collect_rows(warehouse.read(fact).select("age"))) == [
        (n,) for n in range(6000)
    ]


def test_date_keys_are_resolved_from_stored_calendar(spark, warehouse):
    now = datetime(2025, 1, 1)
    epochs = [1_500_000_000, -1, 86_400, 2**63 - 1]
    calendar_df = build_calendar(spark, date(2000, 1, 1)).selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS insert_date"
    )
    warehouse.table(CALENDAR_TABLE).append(calendar_df)
    for _ in range(2):
        add_days(warehouse, date(1969, 12, 30), date(1970, 1, 1), now)
    assert warehouse.read(CALENDAR_TABLE).count() == 10_953

    staging_df = make_df(
        spark,
        [{"load_id": "a", FACT_ADVERT.staged_epoch: epoch} for epoch in epochs],
        SCHEMAS[STAGING_TABLE],
    )
    facts_df = StarLoader(warehouse, now).load(staging_df, [FACT_ADVERT])[FACT_ADVERT]
    assert_same_rows(
        collect_rows(facts_df.select(FACT_ADVERT.date_key)),
        [(6405,), (10_952,), (None,)],
    )
    denormalized_df = denormalize_facts(
        warehouse.facts(), warehouse.members(), get_custom_calendar(warehouse)
    )
    assert_same_rows(
        collect_rows(denormalized_df.select("fulldate")),
        [(date(2017, 7, 14),), (date(1969, 12, 31),), (None,)],
    )
    with pytest.raises(ValueError, match="count from 2009-01-01"):
        advert_cube(spark, warehouse.root)
