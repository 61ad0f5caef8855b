"""Tests for the scans and shuffles of a large star schema load. All data is synthetic."""

from __future__ import annotations

import json
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starboard.functions.columns import all_not_null
from starboard.jobs.landing import LoadSettings
from starboard.jobs.star import StarLoader
from starboard.model import (
    DIM_ADVERT,
    DIM_JOB,
    DIMENSIONS,
    FACTS,
    STAGING_TABLE,
    TEXT_LIMITS,
)
from starboard.operators import facts, fingerprints, sizes
from starboard.operators.flatten import to_nested_rows
from starboard.operators.members import find_new_members, union_members
from starboard.storage.table import Table
from starboard.storage.warehouse import Warehouse
from starboard.streaming.loads import watch_landing
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    make_posting,
    collect_rows,
)
from tests.test_volumes import get_operator_input_columns


@pytest.fixture
def shuffles(monkeypatch) -> dict[str, list[set[str]]]:
    """Map each table's surrogate key column to the input columns of every shuffle in its latest append."""
    original_append = Table.append
    shuffle_columns = {}
    lock = Lock()

    def append_spy(table, rows, batch=None):
        # Tables are written concurrently and plans are captured from shared stdout, so a lock is needed.
        with lock:
            shuffle_columns[table.key] = get_operator_input_columns(
                "Exchange", physical_plan(rows)
            )
        return original_append(table, rows, batch)

    monkeypatch.setattr(Table, "append", append_spy)
    return shuffle_columns


def test_fact_dimension_lookups_do_not_shuffle_text_columns(
    spark, awkward_dir, without_broadcast, shuffles
):
    warehouse = Warehouse(spark, awkward_dir).working_copy()
    inserted = StarLoader(warehouse).load(warehouse.read(STAGING_TABLE))
    for fact in FACTS:
        assert shuffles[fact.key]
        assert not any(columns & TEXT_LIMITS.keys() for columns in shuffles[fact.key])
        expected = facts.build_fact_rows(
            warehouse.read(STAGING_TABLE), fact, warehouse.members()
        )
        assert_same_rows(
            collect_rows(inserted[fact].select(expected.columns)),
            collect_rows(expected),
        )


@pytest.mark.parametrize("is_narrowed", [False, True])
@pytest.mark.parametrize(
    ("other_title", "keeps_texts"), [("Chef", True), ("Baker", False)]
)
def test_joins_on_text_columns_only_for_fingerprint_collisions(
    spark, without_broadcast, monkeypatch, other_title, keeps_texts, is_narrowed
):
    def fingerprint_by_length(columns):
        return F.when(all_not_null(columns), F.length(F.concat(*columns)))

    monkeypatch.setattr(fingerprints, "fingerprint", fingerprint_by_length)
    monkeypatch.setattr(facts, "fingerprint", fingerprint_by_length)
    job_rows = [
        (1, "a", "Cook"),
        (2, "a", "Cook"),
        (3, "a", other_title),
        (4, "a", None),
        (5, None, "a"),
    ]
    jobs = make_df(spark, job_rows, "dim_job_id long, id string, title string")
    members = fingerprints.fingerprint_members(jobs, DIM_JOB, is_narrowed)
    assert ("title" in members.columns) == keeps_texts
    staged = make_df(
        spark, [row[1:] for row in job_rows[1:]], "id string, title string"
    )
    assert_same_rows(
        collect_rows(facts.with_member_keys(staged, {DIM_JOB: members})),
        [
            ("a", "Cook", 1),
            ("a", "Cook", 2),
            ("a", other_title, 3),
            ("a", None, None),
            (None, "a", None),
        ],
    )


def test_large_load_shuffles_jobs_and_adverts_once(
    spark, awkward_dir, without_broadcast, shuffles
):
    warehouse = Warehouse(spark, awkward_dir)
    inserted = StarLoader(warehouse.working_copy()).load(
        warehouse.read(STAGING_TABLE), [DIM_JOB, DIM_ADVERT]
    )
    for dimension, df in inserted.items():
        assert len(shuffles[dimension.key]) == 1
        expected = find_new_members(
            warehouse.read(STAGING_TABLE), warehouse.read(dimension), dimension
        )
        assert_same_rows(
            collect_rows(df.select(expected.columns)), collect_rows(expected)
        )


def test_micro_batch_copies_from_each_dimension_once(
    spark, awkward_dir, without_broadcast, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    input_files = []

    def parquet_spy(writer, *args, **kwargs):
        input_files.extend(writer._df.inputFiles())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(json.dumps(make_posting()))
    warehouse = Warehouse(spark, awkward_dir).working_copy()
    watch_landing(warehouse, LoadSettings(str(tmp_path / "in"), str(tmp_path / "done")))
    for dimension in DIMENSIONS:
        assert (
            sum(file.endswith(f"/{dimension.name}.parquet") for file in input_files)
            == 1
        )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_prefiltered_dimensions_keep_null_keys_and_duplicates(
    spark, awkward_dir, monkeypatch, request, may_broadcast
):
    def run_load() -> list[tuple]:
        warehouse = Warehouse(spark, awkward_dir).working_copy()
        inserted = StarLoader(warehouse, null_safe=True).load(
            to_nested_rows(warehouse.read("postings"))
        )
        members = union_members({dim: inserted[dim] for dim in DIMENSIONS}).select(
            "dim_table", "value_1", "value_2"
        )
        return collect_rows(members) + collect_rows(
            facts.denormalize_facts(
                {fact: inserted[fact] for fact in FACTS}, warehouse.members()
            )
        )

    unfiltered_result = run_load()
    monkeypatch.setattr(sizes, "REPEATED_BROADCAST_BYTES", 0)
    if not may_broadcast:
        request.getfixturevalue("without_broadcast")
    with sizes.repeated_lookups(spark):
        assert_same_rows(run_load(), unfiltered_result)
