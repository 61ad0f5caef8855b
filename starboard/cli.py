"""Load a job board's JSON exports into a star schema, and look after it.

Arguments can also be read from a file, one per line, by naming it as @FILE.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from starboard.jobs import repairs
from starboard.jobs.calendar import add_days
from starboard.jobs.derived import export_wide_applications, refresh_summary
from starboard.jobs.landing import LoadSettings, load_landing
from starboard.jobs.lines import load_lines
from starboard.jobs.publishing import DEFAULT_SCHEMA, PUBLISHED_TABLES, publish_star
from starboard.jobs.refusals import (
    find_validation_errors,
    find_rejected_files,
    salvage_files,
)
from starboard.jobs.retention import erase_expired_applicants
from starboard.jobs.star import StarLoader, utc_now
from starboard.model import FACT_APPLICANT, STAGING_TABLE
from starboard.plans.catalog import QUERIES
from starboard.session import build_session, map_concurrently
from starboard.sources.database import SETTINGS_PREFIX, DatabaseTable
from starboard.sources.lines import read_lines
from starboard.storage.warehouse import Warehouse
from starboard.streaming.loads import FILES_PER_BATCH, watch_landing

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starboard").setLevel(logging.INFO)
    arguments.command(arguments)


def load(arguments: Arguments) -> None:
    """Load all waiting files in one run and move them to history, or finish a run that was stopped."""
    load_landing(*_configure_file_load(arguments))


def watch(arguments: Arguments) -> None:
    """Load and archive the waiting files in batches, until none is left."""
    watch_landing(
        *_configure_file_load(arguments), files_per_batch=arguments.files_per_batch
    )


def lines(arguments: Arguments) -> None:
    """Load files with one document per line. They stay where they are, and each is known by its full path."""
    loader = StarLoader(
        _open_star_warehouse(arguments),
        null_safe=True,
        replace_loads=arguments.replace_loads,
    )
    load_lines(read_lines(loader.warehouse.spark, arguments.path), loader)


def explain(arguments: Arguments) -> None:
    """List every fault of the files that a load would refuse."""
    _write_or_show(
        find_validation_errors(
            find_rejected_files(build_session(), arguments.landing), arguments.landing
        ),
        arguments,
    )


def salvage(arguments: Arguments) -> None:
    """Move the refused files aside, and leave their sound documents for the next load."""
    _write_or_show(
        salvage_files(build_session(), arguments.landing, arguments.rejected), arguments
    )


def extend(arguments: Arguments) -> None:
    """Add the days of a range that the calendar lacks. Later loads take their date keys from it."""
    add_days(_open_warehouse(arguments), arguments.first, arguments.last, utc_now())


def expire(arguments: Arguments) -> None:
    """Erase the names and ages of the applicants last loaded before a time, keeping their facts."""
    log.info(
        "erased %d applicants",
        erase_expired_applicants(_open_warehouse(arguments), arguments.before).count(),
    )


def repair(arguments: Arguments) -> None:
    """Merge members stored twice, remove facts loaded twice, and add placeholders for deleted members."""
    warehouse = _open_warehouse(arguments)
    log.info("merged away %d members", repairs.merge_members(warehouse).count())
    log.info("removed %d facts", repairs.remove_reloaded_facts(warehouse).count())
    log.info(
        "added %d placeholders",
        repairs.add_placeholder_members(warehouse, utc_now()).count(),
    )


def rollback(arguments: Arguments) -> None:
    """Remove the loads that reached only one of the fact tables, and name them."""
    _write_or_show(
        repairs.remove_unfinished_loads(_open_warehouse(arguments)), arguments
    )


def compact(arguments: Arguments) -> None:
    """Merge the small files that frequent loads leave in each table."""
    warehouse = _open_warehouse(arguments)
    map_concurrently(
        warehouse.spark,
        warehouse.table_names(),
        lambda name: warehouse.table(name).compact(),
    )


def publish(arguments: Arguments) -> None:
    """Create the star's tables in the SQL database at spark.starboard.jdbc.url, and append the rows they lack."""
    warehouse = _open_warehouse(arguments)
    tables = {
        name: warehouse.read(name) for name in arguments.table or PUBLISHED_TABLES
    }
    database = _get_database_table(warehouse, arguments.schema)
    for name, n_rows in publish_star(
        tables, database, warehouse, arguments.schema, arguments.replace
    ).items():
        log.info("wrote %d rows to %s", n_rows, name)


def summarize(arguments: Arguments) -> None:
    """Merge the newly loaded application facts into the daily_summary table."""
    warehouse = _open_warehouse(arguments)
    refresh_summary(warehouse.table("daily_summary"), warehouse.table(FACT_APPLICANT))


def export(arguments: Arguments) -> None:
    """Write the application facts with their names by year and month, and print the folder."""
    warehouse = _open_warehouse(arguments)
    table = warehouse.table("application_export")
    export_wide_applications(table, warehouse)
    print(*table.version.segments)


def query(arguments: Arguments) -> None:
    """Run a ready-made query. It leaves the warehouse as it is."""
    _write_or_show(
        QUERIES[arguments.name](build_session(), arguments.warehouse), arguments
    )


def sql(arguments: Arguments) -> None:
    """Run a Spark SQL query over the tables of the warehouse."""
    warehouse = _open_warehouse(arguments)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments)


def unused(arguments: Arguments) -> None:
    """Print the data folders that no table needs any more."""
    warehouse = _open_warehouse(arguments)
    for name in warehouse.table_names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def queries(_: Arguments) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name}: {_get_docstring_summary(function)}")


def _open_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _open_star_warehouse(arguments: Arguments) -> Warehouse:
    warehouse = Warehouse.create(build_session(), arguments.warehouse)
    StarLoader(warehouse).create_star()
    return warehouse


def _get_database_table(warehouse: Warehouse, default_name: str) -> DatabaseTable:
    """A real load must not fall back on the throwaway database."""
    if not warehouse.spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        raise SystemExit(f"set {SETTINGS_PREFIX}url to the database to write to")
    return DatabaseTable.from_session(warehouse.spark, default_name)


def _configure_file_load(arguments: Arguments) -> tuple[Warehouse, LoadSettings]:
    warehouse = _open_star_warehouse(arguments)
    return warehouse, LoadSettings(
        arguments.landing,
        arguments.history,
        staging_table=arguments.staging_table,
        overlong_table=arguments.overlong_table,
        database=(
            _get_database_table(warehouse, arguments.staging_table)
            if arguments.to_database
            else None
        ),
        rescale_times=arguments.rescale_times,
        null_safe=arguments.null_safe,
        replace_loads=arguments.replace_loads,
    )


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=40)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--warehouse", required=True, help="folder of the tables")

    landed = argparse.ArgumentParser(add_help=False)
    landed.add_argument("--landing", required=True, help="folder in which files arrive")

    replacing = argparse.ArgumentParser(add_help=False)
    replacing.add_argument(
        "--replace-loads",
        action="store_true",
        help="let a file replace the facts of its name",
    )

    loading = argparse.ArgumentParser(
        add_help=False, parents=[stored, landed, replacing]
    )
    loading.add_argument(
        "--history", required=True, help="folder that loaded files move to"
    )
    loading.add_argument(
        "--staging-table",
        default=STAGING_TABLE,
        help="table for the flat rows of a run",
    )
    loading.add_argument(
        "--overlong-table",
        help="enforce the text lengths, and put rejected rows in this table",
    )
    loading.add_argument(
        "--rescale-times",
        action="store_true",
        help="convert milliseconds and finer to seconds",
    )
    loading.add_argument(
        "--null-safe", action="store_true", help="store an incomplete member only once"
    )
    loading.add_argument(
        "--to-database",
        action="store_true",
        help="copy staging to spark.starboard.jdbc.url too",
    )

    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    reading.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --output"
    )

    parser = argparse.ArgumentParser(
        prog="starboard", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Arguments], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=_get_docstring_summary(command), parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(load, loading)
    add(watch, loading).add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH
    )
    add(lines, stored, replacing).add_argument(
        "path", help="file, folder or glob of JSON lines"
    )
    for command in (repair, compact, summarize, export, unused):
        add(command, stored)
    add(explain, landed, reading)
    add(salvage, landed, reading).add_argument(
        "--rejected", required=True, help="folder that refused files move to"
    )
    extending = add(extend, stored)
    for end in ("first", "last"):
        extending.add_argument(
            end, type=date.fromisoformat, help=f"{end} day, as YYYY-MM-DD"
        )
    add(expire, stored).add_argument(
        "before", type=datetime.fromisoformat, help="UTC time, as YYYY-MM-DD[THH:MM]"
    )
    add(rollback, stored, reading)
    publishing = add(publish, stored)
    publishing.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="schema of the tables in the database"
    )
    publishing.add_argument(
        "--table",
        action="append",
        choices=PUBLISHED_TABLES,
        help="only this one; repeatable",
    )
    publishing.add_argument(
        "--replace",
        action="store_true",
        help="rewrite the tables, as is needed after a repair",
    )
    add(query, stored, reading).add_argument("name", choices=QUERIES, metavar="NAME")
    add(sql, stored, reading).add_argument("statement")
    add(queries)
    return parser
