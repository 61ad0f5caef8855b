"""Tests for streaming queries across crashes and restarts."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from starboard.model import (
    FACT_APPLICANT,
    QUARANTINED_LINES_TABLE,
    SCHEMAS,
    STAGED_LINES_TABLE,
    STAR_TABLES,
)
from starboard.plans.rehearsal import SimulatedCrash, crash_before
from starboard.storage.table import Table
from starboard.streaming.feed import simulate_deliveries
from starboard.streaming.loads import (
    SAVE_PROGRESS_STEP,
    load_posting_stream,
    stage_line_stream,
)
from starboard.streaming.runner import process_available_batches
from starboard.streaming.tracking import (
    LiveTable,
    count_daily_applications,
    pass_new_applications,
    track_advert_states,
)
from tests.support import make_df, make_posting, collect_rows

APPLIED_AT = datetime(2017, 7, 15, 2, 40)


class WatchedFolder:
    """A streaming source directory that tests append loads to as Parquet files."""

    def __init__(self, spark, folder, table="postings"):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = SCHEMAS[table]
        self.loads = count()
        self.stream = spark.readStream.schema(self.schema).parquet(self.folder)

    def deliver(self, *rows, landed_at=APPLIED_AT):
        load_metadata = {"load_id": f"load-{next(self.loads)}", "landed_at": landed_at}
        numbered_rows = [
            {**load_metadata, "doc_no": row_no, "line_no": row_no, **row}
            for row_no, row in enumerate(rows, 1)
        ]
        make_df(self.spark, numbered_rows, self.schema).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def inbox(spark, tmp_path) -> WatchedFolder:
    return WatchedFolder(spark, tmp_path / "inbox")


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that crashes a job after it writes its output but before Spark commits the checkpoint."""
    original_append = Table.append

    def append_and_crash(*args):
        original_append(*args)
        raise SimulatedCrash

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Table, "append", append_and_crash)
            job(*args)

    return run


def test_replayed_batch_does_not_duplicate_members_or_facts(inbox, warehouse):
    inbox.deliver(make_posting("j1", sector=None))
    with pytest.raises(SimulatedCrash):
        load_posting_stream(
            inbox.stream, warehouse, before_step=crash_before(SAVE_PROGRESS_STEP)
        )
    rows_before_restart = collect_rows(warehouse.read(FACT_APPLICANT))

    inbox.deliver(make_posting("j2", ["Ada", "Bo"], sector=None))
    load_posting_stream(inbox.stream, warehouse)
    key_counts = [
        warehouse.read(table).agg(F.count("*"), F.count_distinct(table.key)).first()
        for table in STAR_TABLES
    ]
    assert key_counts == [(n, n) for n in (1, 2, 1, 1, 2, 2, 2, 3)]
    assert len(rows_before_restart) == 1 and rows_before_restart[0] in collect_rows(
        warehouse.read(FACT_APPLICANT)
    )


def test_applications_are_emitted_exactly_once_across_crashes(
    inbox, warehouse, crash_after_writing
):
    inbox.deliver(make_posting(applicants=["Ada", "Ada", None]))
    crash_after_writing(pass_new_applications, inbox.stream, warehouse)
    inbox.deliver(
        make_posting(applicants=["Ada", None, "Bo"]), landed_at=datetime(2035, 1, 1)
    )
    emitted_df = pass_new_applications(inbox.stream, warehouse)
    assert collect_rows(emitted_df.select("first_name").orderBy("first_name")) == [
        (None,),
        ("Ada",),
        ("Bo",),
    ]


def test_daily_counts_include_late_arriving_data(inbox, warehouse, crash_after_writing):
    inbox.deliver(make_posting(), landed_at=APPLIED_AT + timedelta(days=30))
    crash_after_writing(count_daily_applications, inbox.stream, warehouse)
    inbox.deliver(
        make_posting(), landed_at=APPLIED_AT + timedelta(days=30, microseconds=1)
    )
    assert collect_rows(count_daily_applications(inbox.stream, warehouse)) == [
        ("Food", date(2017, 7, 15), 2, 1)
    ]


def test_out_of_order_load_does_not_overwrite_newer_state(inbox, warehouse):
    newer = datetime(2024, 6, 1)
    older = datetime(2024, 1, 1)
    inbox.deliver(
        make_posting(adverts={"id": "advert-j1", "status": None}), landed_at=newer
    )
    track_advert_states(inbox.stream, warehouse)
    inbox.deliver(make_posting(applicants=["Ada", "Bo"]), landed_at=older)
    assert collect_rows(track_advert_states(inbox.stream, warehouse)) == [
        ("advert-j1", None, 1, 2, 2, older, newer)
    ]


def test_lines_are_staged_and_quarantined_exactly_once(
    spark, tmp_path, warehouse, crash_after_writing
):
    inbox = WatchedFolder(spark, tmp_path / "lines", "posting_lines")
    # The second line is intentionally truncated.
    inbox.deliver(
        {"line_text": '{"applicants": [null, {"age": 3}]}'},
        {"line_text": '{"id"'},
        {"line_text": " "},
    )
    crash_after_writing(stage_line_stream, inbox.stream, warehouse)
    stage_line_stream(inbox.stream, warehouse)
    assert collect_rows(
        warehouse.read(STAGED_LINES_TABLE).select("line_no", "applicants_age")
    ) == [(1, None), (1, 3)]
    assert collect_rows(warehouse.read(QUARANTINED_LINES_TABLE)) == [
        ("load-0", 2, '{"id"')
    ]


def test_live_table_compaction_limits_segment_count(inbox, warehouse):
    live_table = LiveTable(warehouse, "documents_per_job", ["id"], max_segments=2)
    for job_id in ("j2", "j3", None, None):
        inbox.deliver(make_posting("j1"), make_posting(job_id))
        live_table.follow(inbox.stream.groupBy("id").count())
    assert dict(collect_rows(live_table.read())) == {"j1": 4, "j2": 1, "j3": 1, None: 2}
    assert len(warehouse.table(live_table.name).version.segments) == 2


def test_table_replay_produces_multiple_batches_without_splitting_loads(
    spark, warehouse
):
    batches = []
    for stream in simulate_deliveries(
        spark.range(400).selectExpr("string(id % 20) AS load_id")
    ):
        process_available_batches(
            stream,
            warehouse,
            "watch",
            lambda df, _: batches.append(collect_rows(df.groupBy("load_id").count())),
        )
    assert len(batches) == 3
    assert sorted(load for batch in batches for load in batch) == sorted(
        (str(load), 20) for load in range(20)
    )
