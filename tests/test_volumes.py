"""Tests for broadcast size, shuffle volume and Python memory usage. All rows and files are synthetic."""

from __future__ import annotations

import json
import re
import tracemalloc

import pyarrow as pa
import pytest

from starboard.jobs.landing import LoadRun, LoadSettings
from starboard.model import DIM_APPLICANT, DIM_JOB, FACT_APPLICANT, STAGING_TABLE
from starboard.operators.facts import build_fact_rows, with_member_names
from starboard.operators.lookup import Lookup, lookup, lookup_all
from starboard.plans.predictions import resolve_applicant_identities
from starboard.session import configured
from starboard.sources import documents, file_tasks
from starboard.sources.files import stream_listing, write_files
from starboard.storage.scratch import materialize
from starboard.storage.warehouse import Warehouse
from starboard.streaming.loads import watch_landing
from starboard.streaming.runner import process_available_batches
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    make_posting,
    collect_rows,
)


def get_operator_input_columns(operator: str, plan: str) -> list[set[str]]:
    """Return the input columns for each occurrence of an operator in a physical plan."""
    column_lists = re.findall(
        rf"^\(\d+\) {operator}\nInput \[\d+\]: \[(.*)\]", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in column_lists]


def test_micro_batch_broadcasts_key_hashes_instead_of_dimension(
    spark, warehouse, tmp_path, monkeypatch
):
    dim_df = materialize(
        spark.range(10_000).selectExpr(
            "id", "if(id = 7, 'Acme', md5(string(id))) AS name"
        )
    )
    keys_df = make_df(spark, [("Acme",), ("New",), (None,)], "name string")
    plans = []
    original_complete = LoadRun.complete

    def complete_with_lookup(run):
        original_complete(run)
        result_df = lookup(keys_df, dim_df, ["name"])
        plans.append(physical_plan(result_df))
        assert_same_rows(
            collect_rows(result_df), [("Acme", 7), ("New", None), (None, None)]
        )

    monkeypatch.setattr(LoadRun, "complete", complete_with_lookup)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(json.dumps(make_posting()))
    watch_landing(
        warehouse,
        LoadSettings(str(tmp_path / "in"), str(tmp_path / "done")),
        files_per_batch=1,
    )
    assert get_operator_input_columns("BroadcastExchange", plans[0]) == [{"_asked_key"}]
    assert re.search(r"hash\(name#\d+, 42\)", plans[0])
    assert get_operator_input_columns(
        "BroadcastExchange", physical_plan(lookup(keys_df, dim_df, ["name"]))
    ) == [{"id", "name"}]


def test_stream_listing_partition_count_does_not_exceed_cores(
    spark, warehouse, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    batches = []
    file_names = [f"{number}.json" for number in range(40 * cores)]
    (tmp_path / "in").mkdir()
    for name in file_names:
        (tmp_path / "in" / name).write_text("[]")

    def record_partition_ids(listing_df, _):
        batches.append(
            dict(
                collect_rows(listing_df.selectExpr("file_name", "spark_partition_id()"))
            )
        )

    process_available_batches(
        stream_listing(spark, str(tmp_path / "in"), len(file_names)),
        warehouse,
        "arrivals",
        record_partition_ids,
    )
    [partition_by_file] = batches
    assert sorted(partition_by_file) == sorted(file_names)
    assert len(set(partition_by_file.values())) <= cores


def test_for_each_record_limits_output_batch_size():
    schema = pa.schema({"number": pa.int64(), "content": pa.binary()})
    listing = pa.record_batch({"number": range(400)})
    batches = list(
        file_tasks.for_each_record(
            lambda _: [{"content": bytes(50_000)}], schema, iter([listing])
        )
    )
    assert [
        number for batch in batches for number in batch["number"].to_pylist()
    ] == list(range(400))
    assert max(batch.nbytes for batch in batches) < 2 * 2**20


def test_for_each_record_limits_peak_memory():
    input_batch = pa.record_batch(
        {"number": range(400), "content": [bytes(50_000)] * 400}
    )
    tracemalloc.start()
    try:
        output_batches = list(
            file_tasks.for_each_record(
                lambda _: [{}], pa.schema({"number": pa.int64()}), iter([input_batch])
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(map(len, output_batches)) == 400
    assert peak_bytes < 4 * 2**20


def test_fact_shuffles_exclude_job_text_columns(spark, awkward_dir, without_broadcast):
    warehouse = Warehouse(spark, awkward_dir)
    enriched_df = with_member_names(
        warehouse.read(FACT_APPLICANT), warehouse.members([DIM_JOB, DIM_APPLICANT])
    )
    shuffles = [
        columns
        for columns in get_operator_input_columns(
            "Exchange", physical_plan(enriched_df)
        )
        if FACT_APPLICANT.key in columns
    ]
    assert len(shuffles) == 2
    assert not any("title" in columns for columns in shuffles)


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def record_batch_sizes(action, schema, batches):
        (tmp_path / "sizes").write_text(
            json.dumps([(len(batch), batch.nbytes) for batch in batches])
        )
        return iter(())

    monkeypatch.setattr(file_tasks, "for_each_record", record_batch_sizes)
    files_df = spark.range(400, numPartitions=1).selectExpr(
        "string(id) AS file_path", "repeat('x', 50000) AS body"
    )
    write_files(files_df, str(tmp_path))
    row_counts, byte_sizes = zip(*json.loads((tmp_path / "sizes").read_text()))
    assert sum(row_counts) == 400
    assert max(byte_sizes) < 2 * 2**20


def test_exact_parser_limits_output_batch_size():
    payloads = [
        json.dumps(make_posting(str(number), title="x" * 50_000)).encode()
        for number in range(100)
    ]
    batches = list(
        documents._parse_exact_batches(iter([pa.array([None, *payloads, b"{"])]))
    )
    first, *valid_results, last = pa.concat_arrays(batches).to_pylist()
    assert (first, last["verdict"]) == (None, "malformed")
    assert [result["documents"][0]["id"] for result in valid_results] == list(
        map(str, range(100))
    )
    assert max(batch.nbytes for batch in batches) < 2 * 2**20


def test_unmatched_rows_skip_shuffle_without_losing_matches(spark):
    source_df = spark.range(60_000).selectExpr(
        "id", "if(id % 9 = 0, 70, id) AS a", "string(nullif(id, 5)) AS b", "id AS c"
    )
    low_match_df = spark.range(12_000).selectExpr("id div 2 * 10 AS a", "id AS x")
    medium_match_df = spark.range(15_000).selectExpr(
        "string(nullif(4 * id, 8)) AS b", "id AS y"
    )
    full_match_df = spark.range(60_000).selectExpr("id AS c", "id AS z")
    lookups = [
        Lookup(table, [key], may_lack_many=True)
        for table, key in (
            (full_match_df, "c"),
            (medium_match_df, "b"),
            (low_match_df, "a"),
        )
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "48k"}):
        result_df = lookup_all(source_df, lookups).select("id", *"abcxyz")
        plan = physical_plan(result_df)
    assert len(re.findall(r"^\(\d+\) Union", plan, re.MULTILINE)) == 2
    expected_df = (
        source_df.join(low_match_df, "a", "left")
        .join(medium_match_df, "b", "left")
        .join(full_match_df, "c", "left")
    )
    assert_same_rows(
        collect_rows(result_df), collect_rows(expected_df.select("id", *"abcxyz"))
    )


def test_facts_with_known_age_skip_identity_hint_joins(
    spark, awkward_dir, without_broadcast
):
    shuffles = get_operator_input_columns(
        "Exchange", physical_plan(resolve_applicant_identities(spark, awkward_dir))
    )
    assert any("fact_id" in columns for columns in shuffles)
    assert not any({"fact_id", "by_age"} <= columns for columns in shuffles)


@pytest.mark.parametrize(
    ("age", "n_shuffles"), [("id div 2", 1), ("if(id % 2 = 0, 30, id)", 2)]
)
def test_facts_are_shuffled_once_unless_duplicates_cause_skew(
    spark, awkward_dir, without_broadcast, age, n_shuffles
):
    warehouse = Warehouse(spark, awkward_dir)
    template_df = warehouse.read(STAGING_TABLE).drop("applicants_age").limit(1)
    staged_df = materialize(
        spark.range(20_000)
        .selectExpr(f"int({age}) AS applicants_age")
        .crossJoin(template_df)
    )
    facts_df = build_fact_rows(
        staged_df, FACT_APPLICANT, warehouse.members(), by_load=True
    )
    assert (
        get_operator_input_columns("Exchange", physical_plan(facts_df)).count(
            set(facts_df.columns)
        )
        == n_shuffles
    )
    assert_same_rows(
        collect_rows(facts_df),
        collect_rows(build_fact_rows(staged_df, FACT_APPLICANT, warehouse.members())),
    )
