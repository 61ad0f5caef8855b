"""Tests that writes are atomic and idempotent, and do not modify externally managed files."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starboard.model import DIM_LOCATION
from starboard.storage import scratch
from starboard.storage.paths import StorePath
from starboard.storage.table import Batch, ConcurrentWriteError
from starboard.storage.warehouse import Warehouse
from tests.support import files_read, make_df, collect_rows, write_tables


def ids(df) -> list[int]:
    return sorted(row[0] for row in collect_rows(df))


def make_locations_df(spark, *keys):
    return make_df(
        spark,
        [(key, "Lyon", datetime(2024, 1, 1), "a.json") for key in keys],
        DIM_LOCATION.schema,
    )


def test_batch_append_is_idempotent(spark, warehouse):
    warehouse.table("t").append(spark.range(2), Batch("job", 0))
    assert ids(warehouse.table("t").append(spark.range(50), Batch("job", 0))) == [0, 1]
    warehouse.table("t").append(spark.range(2, 3), Batch("other job", 0))
    warehouse.table("t").append(spark.range(3, 4), Batch("job", 1))
    assert ids(warehouse.read("t")) == [0, 1, 2, 3]


def test_table_can_be_replaced_by_self_referencing_query(spark, warehouse):
    original_df = warehouse.table("t").append(spark.range(3))
    warehouse.table("t").replace(original_df.selectExpr("id + 10 AS id"))
    assert ids(warehouse.read("t")) == [10, 11, 12]
    assert ids(original_df) == [0, 1, 2]
    assert len(warehouse.table("t").unused_folders()) == 1


def test_failed_transaction_commits_nothing(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(1))
    with pytest.raises(Exception, match="disk full"), table.one_step():
        table.replace(spark.range(5))
        table.append(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert ids(table.read()) == ids(warehouse.read("t")) == [0]


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    first_writer = warehouse.table(DIM_LOCATION)
    second_writer = warehouse.table(DIM_LOCATION)
    first_writer.append(make_locations_df(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(make_locations_df(spark, 1))
    assert ids(warehouse.read(DIM_LOCATION)) == [1]


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="takes the columns"):
        warehouse.table(DIM_LOCATION).append(
            make_locations_df(spark, 1).withColumn("city", F.lit(5))
        )


def test_rewrite_replaces_only_affected_segments_and_preserves_key_high_water_mark(
    spark, warehouse
):
    table = warehouse.table(DIM_LOCATION)
    table.append(make_locations_df(spark, 1, 2))
    table.append(make_locations_df(spark, 3, 9).coalesce(1))
    unaffected, affected = table.version.segments
    table.rewrite(
        lambda df: df.filter("dim_location_id = 9"),
        lambda df: df.filter("dim_location_id != 9"),
    )

    reopened = warehouse.table(DIM_LOCATION)
    assert (
        unaffected in reopened.version.segments
        and affected not in reopened.version.segments
    )
    assert ids(reopened.read()) == [1, 2, 3]
    assert reopened.highest_key() == 9


def test_rewrite_preserves_unaffected_files_in_external_directory(spark, warehouse):
    for keys in ((1, 2), (3, 4), (5, 6)):
        make_locations_df(spark, *keys).coalesce(1).write.mode("append").parquet(
            f"{warehouse.root}/dim_location.parquet"
        )
    external_files = files_read(warehouse.read(DIM_LOCATION))
    warehouse.table(DIM_LOCATION).rewrite(
        lambda df: df.filter("dim_location_id = 3"),
        lambda df: df.filter("dim_location_id != 3"),
    )
    assert ids(warehouse.read(DIM_LOCATION)) == [1, 2, 4, 5, 6]
    assert len(external_files & files_read(warehouse.read(DIM_LOCATION))) == 2
    assert "part-" not in repr(warehouse.table(DIM_LOCATION).version)

    table_copy = warehouse.working_copy().table(DIM_LOCATION)
    table_copy.rewrite(
        lambda df: df.filter("dim_location_id = 5"),
        lambda df: df.filter("dim_location_id != 5"),
    )
    table_copy.compact()
    assert ids(table_copy.read()) == [1, 2, 4, 6]


def test_read_tolerates_expired_versions_and_unrelated_files(
    spark, warehouse, tmp_path
):
    for i in range(3):
        warehouse.table("t").append(spark.range(i, i + 1))
    [first_version_file] = tmp_path.glob("*/t/_versions/0000000001.json")
    first_version_file.unlink()
    assert ids(warehouse.read("t")) == [0, 1, 2]
    for unrelated_name in (".keep", "notes.json", "9.json.bak"):
        first_version_file.with_name(unrelated_name).touch()
    assert ids(warehouse.read("t")) == [0, 1, 2]


def test_compaction_merges_small_segments_and_preserves_batch_idempotency(
    spark, warehouse
):
    table = warehouse.table("t")
    table.append(spark.range(3, 100_000))
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), Batch("job", batch_id))
    large_segment = table.version.segments[0]
    table.compact(below_bytes=20_000)

    reopened = warehouse.table("t")
    assert (
        len(reopened.version.segments) == 2
        and large_segment in reopened.version.segments
    )
    assert ids(reopened.append(spark.range(2, 3), Batch("job", 2))) == [2]
    assert ids(reopened.read()) == list(range(100_000))


def test_working_copy_does_not_modify_original(spark, tmp_path):
    original = Warehouse(
        spark, write_tables(tmp_path, dim_location=[{"dim_location_id": 4}])
    )
    original_files = {path: path.read_bytes() for path in Path(tmp_path).iterdir()}
    working_copy = original.working_copy()
    assert working_copy.table(DIM_LOCATION).highest_key() == 4
    working_copy.table(DIM_LOCATION).append(make_locations_df(spark, 5))
    assert ids(working_copy.read(DIM_LOCATION)) == [4, 5]
    assert {
        path: path.read_bytes() for path in Path(tmp_path).iterdir()
    } == original_files


def test_missing_warehouse_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "nowhere"))


def test_scratch_path_is_under_session_checkpoint_directory(spark):
    scratch_path = scratch.new_scratch_path(spark, "test")
    assert (
        spark.conf.get("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
        in scratch_path
    )


def test_self_cleaning_step_deletes_only_its_own_scratch_files(spark):
    input_df = scratch.materialize(spark.range(3))
    scratch_files = []

    @scratch.self_cleaning
    def double_ids(df):
        df = scratch.materialize(df.selectExpr("2 * id AS id"))
        scratch_files.extend(df.inputFiles())
        return df

    assert ids(double_ids(input_df)) == [0, 2, 4] and ids(input_df) == [0, 1, 2]
    assert scratch_files and not any(
        StorePath(spark, file).exists() for file in scratch_files
    )
