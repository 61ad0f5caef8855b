"""What repairs and merges leave in the tables, and that doing them twice changes nothing."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from starboard.jobs.derived import export_wide_applications, refresh_summary, upsert
from starboard.jobs.repairs import (
    add_placeholder_members,
    merge_members,
    remove_reloaded_facts,
    remove_unfinished_loads,
)
from starboard.jobs.retention import erase_expired_applicants
from starboard.jobs.star import StarLoader
from starboard.model import (
    DIM_APPLICANT,
    DIMENSIONS,
    FACT_ADVERT,
    FACT_APPLICANT,
    FACTS,
    STAGING_TABLE,
    STAR_TABLES,
)
from starboard.plans.reports import applicant_ages_by_sector
from starboard.session import configured
from starboard.sources.database import DatabaseTable
from starboard.storage.table import Batch, Table
from starboard.storage.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture
def star(spark, awkward_dir) -> Warehouse:
    return Warehouse(spark, awkward_dir).working_copy()


def get_rows_by_key(star) -> dict:
    """For each table, its rows by surrogate key."""
    return {
        table: {row[table.key]: row for row in star.read(table).toArrow().to_pylist()}
        for table in STAR_TABLES
    }


def get_table_versions(star) -> list[int]:
    return [star.table(table).version.number for table in STAR_TABLES]


def test_merging_removes_the_copies_and_repoints_only_their_facts(star):
    expected = get_rows_by_key(star)
    kept = {
        (name, removed): kept
        for name, removed, kept, _ in collect_rows(merge_members(star))
    }
    for dimension in DIMENSIONS:
        members = expected[dimension].items()
        expected[dimension] = {
            key: row for key, row in members if (dimension.name, key) not in kept
        }
    for fact in FACTS:
        for row in expected[fact].values():
            row.update(
                {
                    each.key: kept.get((each.name, row[each.key]), row[each.key])
                    for each in fact.dimensions
                }
            )
    assert kept and get_rows_by_key(star) == expected

    before = get_table_versions(star)
    assert merge_members(star).isEmpty() and get_table_versions(star) == before


def test_removing_reloaded_facts_keeps_the_others_unchanged(star):
    expected = get_rows_by_key(star)
    removed = {
        (name, key) for name, key, _, _ in collect_rows(remove_reloaded_facts(star))
    }
    for fact in FACTS:
        expected[fact] = {
            key: row
            for key, row in expected[fact].items()
            if (fact.name, key) not in removed
        }
    assert removed and get_rows_by_key(star) == expected

    before = get_table_versions(star)
    assert remove_reloaded_facts(star).isEmpty() and get_table_versions(star) == before


def test_rolling_back_removes_only_the_loads_that_one_fact_table_lacks(star):
    expected = get_rows_by_key(star)
    for fact in FACTS:
        expected[fact] = {
            key: row
            for key, row in expected[fact].items()
            if row["load_id"] != f"only {fact.name}"
        }
    assert (
        remove_unfinished_loads(star).count() == 2 and get_rows_by_key(star) == expected
    )

    before = get_table_versions(star)
    assert (
        remove_unfinished_loads(star).isEmpty() and get_table_versions(star) == before
    )


def test_a_run_that_can_be_resumed_is_not_rolled_back(star):
    star.table(FACT_ADVERT).append(star.read(FACT_ADVERT).limit(0), Batch("nightly", 0))
    with pytest.raises(RuntimeError, match="nightly stopped between the fact tables"):
        remove_unfinished_loads(star)


def test_placeholders_leave_no_key_dangling_and_no_row_changed(star):
    stored = get_rows_by_key(star)
    n_added = add_placeholder_members(star, datetime(2025, 1, 1)).count()
    repaired = get_rows_by_key(star)
    assert (
        sum(len(repaired[table]) - len(stored[table]) for table in STAR_TABLES)
        == n_added
        > 0
    )
    assert all(
        stored[table].items() <= repaired[table].items() for table in STAR_TABLES
    )
    for fact in FACTS:
        for dimension in fact.dimensions:
            assert {row[dimension.key] for row in repaired[fact].values()} <= {
                None,
                *repaired[dimension],
            }

    before = get_table_versions(star)
    assert (
        add_placeholder_members(star, datetime(2025, 1, 2)).isEmpty()
        and get_table_versions(star) == before
    )


def test_placeholders_change_no_report_and_are_never_merged(
    spark, awkward_dir, tmp_path
):
    star = Warehouse(spark, shutil.copytree(awkward_dir, f"{tmp_path}/star"))
    report = collect_rows(applicant_ages_by_sector(spark, star.root))
    added = {
        row[:2]
        for row in collect_rows(add_placeholder_members(star, datetime(2025, 1, 1)))
    }
    assert_same_rows(collect_rows(applicant_ages_by_sector(spark, star.root)), report)
    merged = {
        (table, key)
        for table, *keys, _ in collect_rows(merge_members(star))
        for key in keys
    }
    assert added and merged and not added & merged


def test_expiry_erases_only_the_expired_and_leaves_them_in_no_file(star):
    stored = get_rows_by_key(star)
    cutoff = datetime(2023, 10, 1)
    stale = {
        DIM_APPLICANT.key: 777_777,
        "first_name": "Stale",
        "insert_date": datetime(2020, 1, 1),
    }
    fact = {FACT_APPLICANT.key: 888_888, "age": 41, "load_id": "old", **stale}
    for table, row in ((DIM_APPLICANT, stale), (FACT_APPLICANT, fact)):
        star.table(table).append(make_df(star.spark, [row], table.schema))
    erased = collect_rows(erase_expired_applicants(star, cutoff))
    expired = {row[0] for row in erased}
    after = get_rows_by_key(star)

    assert (777_777, datetime(2020, 1, 1), 1, 1) in erased
    assert after[DIM_APPLICANT] == {
        key: row for key, row in stored[DIM_APPLICANT].items() if key not in expired
    }
    cleared = {DIM_APPLICANT.key: None, "age": None}
    assert after[FACT_APPLICANT].pop(888_888).items() >= cleared.items()
    assert after[FACT_APPLICANT] == {
        key: row | cleared if row[DIM_APPLICANT.key] in expired else row
        for key, row in stored[FACT_APPLICANT].items()
    }
    assert (
        star.spark.read.parquet(*star.read(DIM_APPLICANT).inputFiles())
        .filter("first_name = 'Stale'")
        .isEmpty()
    )
    before = get_table_versions(star)
    assert (
        erase_expired_applicants(star, cutoff).isEmpty()
        and get_table_versions(star) == before
    )


def test_replacing_loads_twice_keeps_other_loads_and_unique_keys(star):
    staged = star.read(STAGING_TABLE)
    facts = FACT_APPLICANT
    others = collect_rows(star.read(facts).join(staged, "load_id", "left_anti"))
    loader = StarLoader(star, null_safe=True, replace_loads=True)
    loader.load(staged, [facts])
    once = collect_rows(star.read(facts).drop(facts.key, "insert_date"))
    again = loader.load(staged, [facts])

    assert all(again[dimension].isEmpty() for dimension in facts.dimensions)
    assert_same_rows(
        collect_rows(star.read(facts).drop(facts.key, "insert_date")), once
    )
    assert_same_rows(
        collect_rows(star.read(facts).join(staged, "load_id", "left_anti")), others
    )
    assert star.read(facts).select(facts.key).distinct().count() == len(once)


def test_upsert_replaces_rows_whole(spark, warehouse):
    def merge(*rows):
        return sorted(
            collect_rows(
                upsert(
                    warehouse.table("t"),
                    make_df(spark, rows, "key string, value int"),
                    ["key"],
                )
            )
        )

    merge(("a", 1), ("b", 2), ("c", None))
    delivery = [("b", None), ("c", None), ("d", 4)]
    merged = [
        ("a", 1, "kept"),
        ("b", None, "updated"),
        ("c", None, "unchanged"),
        ("d", 4, "inserted"),
    ]
    assert merge(*delivery) == merged
    assert merge(*delivery) == [
        ("a", 1, "kept"),
        *((*row, "unchanged") for row in delivery),
    ]


def test_a_refresh_counts_each_fact_once_even_if_loads_share_their_time(
    spark, warehouse
):
    def refresh(*new_keys):
        rows = [
            {FACT_APPLICANT.key: key, "age": 20, "insert_date": datetime(2024, 1, 1)}
            for key in new_keys
        ]
        warehouse.table(FACT_APPLICANT).append(
            make_df(spark, rows, FACT_APPLICANT.schema)
        )
        summary = refresh_summary(
            warehouse.table("summary"), warehouse.table(FACT_APPLICANT)
        )
        return collect_rows(summary.select("n_facts", "age_sum", "outcome"))

    assert refresh(1, 2) == [(2, 40, "inserted")]
    assert refresh() == [(2, 40, "kept")]
    assert refresh(3) == [(3, 60, "updated")]


def test_a_refresh_leaves_the_files_of_other_days_alone(spark, warehouse, uncoalesced):
    def refresh(days: dict[int, int | None]) -> set[str]:
        rows = [
            {
                FACT_APPLICANT.key: key,
                "application_date_id": day,
                "insert_date": datetime(2024, 1, 1),
            }
            for key, day in days.items()
        ]
        warehouse.table(FACT_APPLICANT).append(
            make_df(spark, rows, FACT_APPLICANT.schema)
        )
        refresh_summary(warehouse.table("summary"), warehouse.table(FACT_APPLICANT))
        return {
            path
            for (path,) in collect_rows(
                warehouse.read("summary").selectExpr("input_file_name()")
            )
        }

    first = refresh({day: day for day in range(1, 401)} | {401: None})
    second = refresh({402: 400, 403: 401, 404: None})
    assert len(first) == 8 and len(first - second) == 2
    assert refresh({}) == second
    expected = [*((day, 1) for day in range(1, 400)), (400, 2), (401, 1), (None, 2)]
    assert_same_rows(
        collect_rows(
            warehouse.read("summary").select("application_date_id", "n_facts")
        ),
        expected,
    )


def test_a_merge_that_fails_halfway_changes_nothing(spark, warehouse, monkeypatch):
    def merge(*rows):
        upsert(
            warehouse.table("t"), make_df(spark, rows, "key string, value int"), ["key"]
        )

    def fail(*_):
        raise OSError("the store is full")

    merge(("a", 1), ("b", 2))
    monkeypatch.setattr(Table, "append", fail)
    with pytest.raises(OSError):
        merge(("a", 3))
    assert sorted(collect_rows(warehouse.read("t"))) == [("a", 1), ("b", 2)]


def test_the_summary_equals_a_fresh_one_after_replay_repairs_and_rollback(star):
    def summary(name: str) -> list[tuple]:
        return collect_rows(
            refresh_summary(star.table(name), star.table(FACT_APPLICANT)).drop(
                "outcome"
            )
        )

    def replay(star: Warehouse) -> None:
        StarLoader(star, replace_loads=True).load(
            star.read(STAGING_TABLE).filter("load_id = 'load 5.json'")
        )

    earlier = summary("running")
    for change in (
        replay,
        merge_members,
        remove_reloaded_facts,
        remove_unfinished_loads,
    ):
        change(star)
        assert set(refreshed := summary("running")) != set(earlier)
        assert_same_rows(earlier := refreshed, summary(change.__name__))


def test_exporting_again_replaces_the_folders_by_year_and_month(star):
    for _ in range(2):
        export_wide_applications(star.table("export"), star)
    assert star.read("export").count() == star.read(FACT_APPLICANT).count()
    assert any(
        "/year=2038/month=12/" in path for path in star.read("export").inputFiles()
    )


def test_a_database_table_gives_back_exactly_what_was_last_written(spark, star):
    url = DatabaseTable.from_session(spark, "unused").url
    settings = {
        "url": url,
        "table": "deliveries",
        "connections": "3",
        "fetchsize": "500",
    }
    with configured(
        spark,
        {f"spark.starboard.jdbc.{name}": value for name, value in settings.items()},
    ):
        table = DatabaseTable.from_session(spark, "unused")
    assert table == DatabaseTable(
        url, "deliveries", {"fetchsize": "500"}, connections=3
    )

    staged = star.read(STAGING_TABLE)
    split_by = "applicants_applicationdate"
    table.overwrite(staged.limit(5))
    table.overwrite(staged)
    stored = table.read(spark, split_by, table.even_cuts(staged, split_by))
    assert stored.rdd.getNumPartitions() > 1
    assert_same_rows(collect_rows(stored), collect_rows(staged))


def test_a_database_write_that_a_retried_task_doubled_is_redone(spark, monkeypatch):
    write = DataFrameWriter.jdbc
    is_first = iter([True])

    def write_twice_at_first(writer, url, name, mode=None, properties=None):
        write(writer, url, name, mode, properties)
        if mode == "overwrite" and next(is_first, False):
            write(writer, url, name, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice_at_first)
    table = DatabaseTable.from_session(spark, "numbers")
    table.overwrite(spark.range(3))
    assert sorted(collect_rows(table.read(spark))) == [(0,), (1,), (2,)]


def test_a_failed_overwrite_leaves_the_old_rows_and_the_declared_lengths(spark):
    table = DatabaseTable.from_session(spark, "statuses")
    table.create(spark, {"ID": "BIGINT", "STATUS": "VARCHAR(8)"}, "ID")
    table.overwrite(
        make_df(spark, [(1, "Active  "), (2, None)], "id long, status string")
    )
    with pytest.raises(Exception, match="truncation"):
        table.overwrite(
            make_df(spark, [(3, "Open"), (4, "Suspended")], "id long, status string")
        )
    assert sorted(collect_rows(table.read(spark))) == [(1, "Active  "), (2, None)]
