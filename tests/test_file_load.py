"""Tests for file ingestion on real directories: validation, crash recovery and streaming. All files are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from starboard.jobs.landing import ARCHIVE_STEP, LoadRun, LoadSettings, load_landing
from starboard.jobs.refusals import (
    find_validation_errors,
    find_rejected_files,
    salvage_files,
)
from starboard.model import (
    DIM_COMPANY,
    DIM_JOB,
    FACT_ADVERT,
    FACT_APPLICANT,
    FACTS,
    STAGING_TABLE,
    STAR_TABLES,
)
from starboard.operators.facts import denormalize_facts
from starboard.plans.rehearsal import SimulatedCrash, crash_before
from starboard.session import configured
from starboard.sources import documents
from starboard.sources.database import DatabaseTable
from starboard.sources.file_tasks import Folder
from starboard.sources.files import list_files, resolve_folder, move_files, write_files
from starboard.sources.lines import read_lines
from starboard.storage.scratch import materialize
from starboard.streaming.loads import watch_landing
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    make_posting,
    collect_rows,
)


@pytest.fixture
def settings(tmp_path) -> LoadSettings:
    (tmp_path / "in [box] 1+1").mkdir()
    return LoadSettings(str(tmp_path / "in [box] 1+1"), str(tmp_path / "done%20"))


def write_landing_file(settings, name, *documents):
    Path(settings.landing, name).write_text(json.dumps(documents, indent=1))


def list_file_names(folder) -> list[str]:
    return (
        sorted(path.name for path in Path(folder).iterdir())
        if Path(folder).exists()
        else []
    )


def get_row_counts(warehouse) -> list[int]:
    """Return row counts for companies, jobs, statuses, cities, adverts, applicants, advert facts and application facts."""
    return [warehouse.read(table).count() for table in STAR_TABLES]


def test_loads_and_archives_valid_file_and_leaves_malformed_file(
    warehouse, settings, caplog
):
    write_landing_file(
        settings,
        "good.json",
        make_posting(applicants=["Ada", "Ada", "Bo"]),
        make_posting("ignored", applicants=[]),
    )
    Path(settings.landing, "cut.json").write_text('{"id": "j2", ')
    inserted = load_landing(warehouse, settings)

    facts = denormalize_facts(
        {fact: inserted[fact] for fact in FACTS}, warehouse.members()
    )
    assert_same_rows(
        collect_rows(
            facts.select(
                "load_id", "job_id", "status", "first_name", "fulldate", "measure"
            )
        ),
        [
            ("good.json", "j1", "Active", None, date(2017, 7, 14), 30),
            ("good.json", "j1", None, "Ada", date(2017, 7, 15), 30),
            ("good.json", "j1", None, "Bo", date(2017, 7, 15), 30),
        ],
    )
    assert (list_file_names(settings.landing), list_file_names(settings.history)) == (
        ["cut.json"],
        ["good.json"],
    )
    assert "malformed file 'cut.json'" in caplog.text

    load_landing(warehouse, settings)
    assert get_row_counts(warehouse) == [1, 1, 1, 1, 1, 2, 1, 2]
    assert warehouse.read(STAGING_TABLE).isEmpty()
    quarantined = warehouse.read(settings.quarantine_table).select(
        "file_name", "verdict", "content"
    )
    assert collect_rows(quarantined) == [("cut.json", "malformed", b'{"id": "j2", ')]


@pytest.mark.parametrize(
    ("options", "companies", "facts"),
    [({}, 2, 2), ({"null_safe": True, "replace_loads": True}, 1, 1)],
)
def test_redelivered_file_is_appended_or_replaced(
    warehouse, settings, options, companies, facts
):
    for title in ("Baker", "Head baker"):
        write_landing_file(settings, "a.json", make_posting(sector=None, title=title))
        load_landing(warehouse, replace(settings, **options))
    assert warehouse.read(DIM_COMPANY).count() == companies
    assert warehouse.read(DIM_JOB).count() == 2
    assert (
        collect_rows(warehouse.read(FACT_ADVERT).select("dim_company_id"))
        == [(None,)] * facts
    )
    assert "Head baker" in Path(settings.history, "a.json").read_text()


def test_recovers_from_crash_at_each_stage_without_loss_or_duplicates(
    warehouse, settings
):
    write_landing_file(settings, "a.json", make_posting("j1", sector=None))
    write_landing_file(settings, "b.json", make_posting("j2", sector=None))
    counts_before_step = {
        DIM_JOB.name: [2, 0, 1, 1, 2, 1, 0, 0],
        FACT_APPLICANT.name: [2, 2, 1, 1, 2, 1, 2, 0],
        ARCHIVE_STEP: [2, 2, 1, 1, 2, 1, 2, 2],
    }
    for day, (step, expected) in enumerate(counts_before_step.items(), start=1):
        with pytest.raises(SimulatedCrash):
            load_landing(
                warehouse,
                settings,
                datetime(2025, 1, day),
                before_step=crash_before(step),
            )
        assert (get_row_counts(warehouse), list_file_names(settings.history)) == (
            expected,
            [],
        )

    # Simulate a crash halfway through archiving, followed by redelivery of a file.
    Path(settings.history).mkdir()
    Path(settings.landing, "a.json").rename(Path(settings.history, "a.json"))
    write_landing_file(
        settings, "b.json", make_posting("j2", applicants=["Ada", "Bo"], sector=None)
    )
    load_landing(warehouse, settings)
    assert get_row_counts(warehouse) == counts_before_step[ARCHIVE_STEP]
    assert collect_rows(
        warehouse.read(FACT_APPLICANT).select("insert_date").distinct()
    ) == [(datetime(2025, 1, 1),)]
    assert list_file_names(settings.landing) == ["b.json"]

    load_landing(warehouse, settings)
    assert get_row_counts(warehouse)[-2:] == [3, 4]
    assert list_file_names(settings.landing) == []


def test_quarantines_overlong_rows_and_writes_valid_rows_to_database(
    spark, warehouse, settings
):
    database = DatabaseTable.from_session(spark, "staging")
    write_landing_file(
        settings,
        "a.json",
        make_posting("j1", title="é" * 128, city="c" * 256),
        make_posting("j2", title="x" * 255),
    )
    load_landing(
        warehouse, replace(settings, overlong_table="overlong", database=database)
    )
    assert collect_rows(
        warehouse.read("overlong").select("id", "offending_columns")
    ) == [("j1", ["title", "city"])]
    assert (
        collect_rows(warehouse.read(DIM_JOB).select("id"))
        == collect_rows(database.read(spark).select("id"))
        == [("j2",)]
    )


def test_rescaled_millisecond_timestamp_gets_correct_date_key(warehouse, settings):
    write_landing_file(
        settings,
        "a.json",
        make_posting(adverts={"publicationDateTime": 1_230_768_000_999}),
    )
    inserted = load_landing(warehouse, replace(settings, rescale_times=True))
    assert collect_rows(inserted[FACT_ADVERT].select(FACT_ADVERT.date_key)) == [(1,)]


def test_streaming_recovers_from_crash_and_loads_reused_file_name(
    warehouse, settings, monkeypatch
):
    write_landing_file(settings, "a.json", make_posting("j1", sector=None))
    write_landing_file(settings, "b.json", make_posting("j2", sector=None))
    original_complete = LoadRun.complete
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            LoadRun,
            "complete",
            lambda run: original_complete(run, crash_before(FACT_APPLICANT.name)),
        )
        watch_landing(warehouse, settings, files_per_batch=1)
    assert get_row_counts(warehouse)[-2:] == [1, 0]

    watch_landing(warehouse, settings, files_per_batch=1)
    assert get_row_counts(warehouse) == [1, 2, 1, 1, 2, 1, 2, 2]

    write_landing_file(settings, "a.json", make_posting("j3", sector=None))
    watch_landing(warehouse, settings)
    assert get_row_counts(warehouse) == [1, 3, 1, 1, 3, 1, 3, 3]
    assert (list_file_names(settings.landing), list_file_names(settings.history)) == (
        [],
        ["a.json", "b.json"],
    )


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="would lie outside"):
        write_files(
            make_df(spark, [("../escape", "")], "file_path string, body string"),
            str(tmp_path / "bucket"),
        )
    assert list_file_names(tmp_path) == []


def test_move_files_rejects_same_source_and_target(spark, settings):
    with pytest.raises(ValueError, match="different folders"):
        move_files(
            list_files(spark, settings.landing),
            settings.landing,
            f"{settings.landing}/",
        )


def test_move_files_is_idempotent(spark, settings):
    write_landing_file(settings, "a.json", make_posting())
    listing = materialize(list_files(spark, settings.landing))
    for _ in range(2):
        assert collect_rows(
            move_files(listing, settings.landing, settings.history)
        ) == [("a.json", True)]
    assert (list_file_names(settings.landing), list_file_names(settings.history)) == (
        [],
        ["a.json"],
    )


def test_files_over_binary_size_limit_are_loaded_or_rejected_normally(
    spark, warehouse, settings, monkeypatch
):
    monkeypatch.setattr(documents, "PART_BYTES", 2000)
    postings = [make_posting(f"j{i}") for i in range(50)]
    write_landing_file(settings, "small.json", make_posting("small"))
    write_landing_file(settings, "large.json", *postings)
    write_landing_file(
        settings, "misfit.json", *postings, {"applicants": [{}, {"age": "30"}]}
    )
    for name, text in {
        "junk": "x" * 9000,
        "cut.json": json.dumps(postings)[:-1],
        "none.json": f"[{' ' * 9000}]",
    }.items():
        Path(settings.landing, name).write_text(text)
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "2000"}):
        watch_landing(warehouse, settings)

    assert get_row_counts(warehouse)[-1] == 51
    logged = collect_rows(
        warehouse.read(settings.log_table)
        .filter("moved")
        .select("file_name", "n_documents")
    )
    assert sorted(logged) == [("large.json", 50), ("none.json", 0), ("small.json", 1)]
    quarantined = collect_rows(
        warehouse.read(settings.quarantine_table).select(
            "file_name", "verdict", "reason"
        )
    )
    assert [row[:2] for row in sorted(quarantined)[:2]] == [
        ("cut.json", "malformed"),
        ("junk", "malformed"),
    ]
    assert max(quarantined) == (
        "misfit.json",
        "misfit",
        "applicants[2].age of document 51 is of the type string",
    )


def test_streaming_logs_every_malformed_file_and_batches_hidden_files(
    warehouse, settings, caplog
):
    for i in range(150):
        Path(settings.landing, f"_hidden-{i}").write_text("{")
    watch_landing(warehouse, settings, files_per_batch=100)
    assert caplog.text.count("skipping malformed file") == 150
    runs = warehouse.read(settings.log_table).groupBy("insert_date").count()
    assert sorted(n_files for _, n_files in collect_rows(runs)) == [50, 100]


def test_reports_every_validation_error_in_rejected_files(spark, settings):
    write_landing_file(settings, "sound", make_posting())
    write_landing_file(
        settings,
        "a",
        {"adverts": {"activeDays": 2**31, "id": []}},
        None,
        {"applicants": [True, {"age": 1.5}]},
    )
    for name, text in {"b": "7", "c": '[{"adverts": 1}', "d": " "}.items():
        Path(settings.landing, name).write_text(text)
    errors = collect_rows(
        find_validation_errors(
            find_rejected_files(spark, settings.landing), settings.landing
        )
    )
    assert all(row[-1] for row in errors)
    assert_same_rows(
        [row[:-1] for row in errors],
        [
            ("a", 1, "adverts.activeDays", "out_of_range", "number"),
            ("a", 2, None, "not_object", "null"),
            ("a", 3, "applicants[1]", "wrong_type", "boolean"),
            ("a", 3, "applicants[2].age", "wrong_type", "number"),
            ("b", 1, None, "not_object", "number"),
            ("c", None, None, "malformed", None),
            ("d", None, None, "empty", None),
        ],
    )


def test_salvage_archives_originals_and_keeps_valid_documents_verbatim(spark, settings):
    valid_json = '{"id": 1.10,  "extra": "é", "applicants": [null, {}]}'
    rejected = {
        "cut": f'[{valid_json}, 5, {{"adverts": 7}}, {valid_json}, {{"id"',
        "glued": "{} {}",
        "junk": "<html>",
        "empty": "",
    }
    for name, text in (rejected | {"sound": valid_json}).items():
        Path(settings.landing, name).write_text(text)
    counts = {
        "cut": (3, 2, 4),
        "glued": (1, 1, 0),
        "junk": (0, 0, 0),
        "empty": (0, 0, 0),
    }
    expected = [
        (name, *counts[name], hashlib.sha256(text.encode()).hexdigest())
        for name, text in rejected.items()
    ]
    for rows in (expected, []):
        assert_same_rows(
            collect_rows(salvage_files(spark, settings.landing, settings.history)), rows
        )
        assert {
            path.name: path.read_text() for path in Path(settings.history).iterdir()
        } == rejected
        assert list_file_names(settings.landing) == ["cut", "glued", "sound"]
        assert (
            Path(settings.landing, "cut").read_text()
            == f"[\n{valid_json},\n{valid_json}\n]\n"
        )


@pytest.mark.parametrize("is_mounted", [True, False], ids=["shared out", "paged"])
def test_file_listing_is_balanced_across_partitions(
    spark, settings, monkeypatch, is_mounted
):
    monkeypatch.setattr(Folder, "is_mounted", is_mounted)
    names = sorted(f"_file {i}" for i in range(400))
    Path(settings.landing, "held").mkdir()
    for name in (*names, "held/deeper"):
        Path(settings.landing, name).write_text("{}")
    listing = list_files(spark, settings.landing)
    assert sorted(row[:2] for row in collect_rows(listing)) == [
        (name, 2) for name in names
    ]
    assert largest_partition_share(listing) < 2 / spark.sparkContext.defaultParallelism
    recursive_listing = list_files(spark, settings.landing, recursive=True)
    assert sorted(row[0] for row in collect_rows(recursive_listing)) == [
        *names,
        "held/deeper",
    ]
    assert list_files(spark, settings.history).isEmpty()


def test_list_and_move_use_session_mount_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("{}")
    with configured(
        spark, {"fs.viewfs.mounttable.deliveries.link./box": tmp_path.as_uri()}
    ):
        source = "viewfs://deliveries/box/in"
        target = "viewfs://deliveries/box/done"
        assert collect_rows(move_files(list_files(spark, source), source, target)) == [
            ("a.json", True)
        ]
    assert list_file_names(tmp_path / "done") == ["a.json"]


def test_object_store_client_uses_session_config(spark):
    # The credentials and endpoints are fake, and no network requests are made.
    s3a_config = {
        "access.key": "made-up",
        "secret.key": "hidden",
        "endpoint": "elsewhere.example",
    }
    s3a_config |= {
        "bucket.board.endpoint": "store.example",
        "endpoint.region": "eu-west-3",
    }
    with configured(
        spark, {f"fs.s3a.{name}": value for name, value in s3a_config.items()}
    ):
        folder = resolve_folder(spark, "s3a://board/landing")
    _, (store_kwargs,) = folder.store.__reduce__()
    options = [
        store_kwargs[name]
        for name in ("access_key", "secret_key", "endpoint_override", "region")
    ]
    assert options == ["made-up", "hidden", "store.example", "eu-west-3"]
    assert folder.path("a.json") == "board/landing/a.json" and "hidden" not in repr(
        folder
    )


def test_lines_are_numbered_across_splits_in_hidden_and_compressed_files(
    spark, tmp_path
):
    lines = [f"é{'x' * (i * 7 % 90)}" * (i % 5 > 0) for i in range(1, 60)]
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "_a.jsonl").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    (tmp_path / "day" / "b.jsonl.gz").write_bytes(
        gzip.compress("\n".join([*lines, ""]).encode())
    )
    (tmp_path / "day" / "other.txt").write_text("not asked for")
    assert sorted(
        collect_rows(read_lines(spark, f"{tmp_path}/d?y/*.jsonl*", piece_bytes=32))
    ) == [
        (f"file:{tmp_path}/day/{name}", *line)
        for name in ("_a.jsonl", "b.jsonl.gz")
        for line in enumerate(lines, 1)
    ]
