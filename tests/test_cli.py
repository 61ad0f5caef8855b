"""End-to-end CLI tests, from files in the landing directory to query results."""

from __future__ import annotations

import json

import pytest

from starboard.cli import main
from starboard.model import QUARANTINED_LINES_TABLE
from starboard.plans.catalog import QUERIES
from starboard.session import configured
from starboard.sources.database import DatabaseTable
from starboard.storage.warehouse import Warehouse
from tests.support import make_posting, collect_rows


def test_loads_maintains_and_queries_warehouse(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(
        json.dumps(make_posting(applicants=["Ada", "Bo"]))
    )
    warehouse_arg = f"--warehouse={tmp_path}/star"
    (tmp_path / "settings").write_text(
        f"{warehouse_arg}\n--landing={tmp_path}/in\n--history={tmp_path}/done\n"
    )
    main(["load", f"@{tmp_path}/settings"])
    assert (tmp_path / "done" / "a.json").exists()

    for command in ("repair", "compact", "summarize", "export"):
        main([command, warehouse_arg])
    assert (
        spark.read.parquet(capsys.readouterr().out.strip())
        .filter("year = 2017 AND month = 7")
        .count()
        == 2
    )

    statement = "SELECT day_of_week, n_facts FROM daily_summary JOIN dim_date ON dim_date_id = application_date_id"
    main(["sql", statement, warehouse_arg, f"--output={tmp_path}/weekdays"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/weekdays")) == [(7, 2)]

    main(["query", "top_companies_per_city", warehouse_arg])
    assert "Acme" in capsys.readouterr().out


def test_jsonl_reload_is_idempotent_and_publishes_to_database(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "feed 1+1.jsonl").write_text(
        json.dumps(make_posting(applicants=["Ada", "Bo"])) + '\n{"id"\n\n'
    )
    warehouse_arg = f"--warehouse={tmp_path}/star"
    feed_uri = f"file:{tmp_path}/feed 1+1.jsonl"
    for _ in range(2):
        main(["lines", f"{tmp_path}/*.jsonl", warehouse_arg, "--replace-loads"])
    quarantined = Warehouse(spark, f"{tmp_path}/star").read(QUARANTINED_LINES_TABLE)
    assert collect_rows(quarantined) == [(feed_uri, 2, '{"id"')]

    main(["rollback", warehouse_arg, f"--output={tmp_path}/removed"])
    assert spark.read.parquet(f"{tmp_path}/removed").isEmpty()

    with pytest.raises(SystemExit, match="jdbc.url"):
        main(["publish", warehouse_arg])
    fact_table = DatabaseTable.from_session(spark, "analytics.fact_job_applicant")
    with configured(spark, {"spark.starboard.jdbc.url": fact_table.url}):
        main(["publish", warehouse_arg, "--schema=analytics"])
    assert (
        collect_rows(fact_table.read(spark).select("load_id", "age"))
        == [(feed_uri, 30)] * 2
    )


def test_feeds_with_same_basename_do_not_overwrite_facts(spark, tmp_path):
    for day in ("d1", "d2"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "_feed.jsonl").write_text(json.dumps(make_posting(day)))
        main(
            [
                "lines",
                f"{tmp_path}/{day}",
                f"--warehouse={tmp_path}/star",
                "--replace-loads",
            ]
        )
    main(["expire", "2999-01-01", f"--warehouse={tmp_path}/star"])
    assert (
        collect_rows(
            Warehouse(spark, f"{tmp_path}/star")
            .read("fact_job_applicant")
            .select("age")
        )
        == [(None,)] * 2
    )


def test_explains_and_salvages_rejected_file(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    # The second document intentionally violates the schema.
    (tmp_path / "in" / "a.json").write_text('[{}, {"adverts": 7}]')
    main(["explain", f"--landing={tmp_path}/in"])
    assert "wrong_type" in capsys.readouterr().out
    main(["salvage", f"--landing={tmp_path}/in", f"--rejected={tmp_path}/aside"])
    assert json.loads((tmp_path / "in" / "a.json").read_text()) == [{}]


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
