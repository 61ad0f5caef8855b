"""Load staged rows into the star schema: dimensions first, then facts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import timestamp_ntz_literal
from starboard.jobs.calendar import create_calendar, get_custom_calendar
from starboard.model import (
    DIM_ADVERT,
    DIM_JOB,
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    Dimension,
    Fact,
    StarTable,
)
from starboard.operators.facts import Members, build_fact_rows
from starboard.operators.fingerprints import fingerprint_members
from starboard.operators.flatten import is_nested, explode_applicants
from starboard.operators.keys import with_unique_keys
from starboard.operators.lookup import lookup
from starboard.operators.members import get_referenced_members, find_new_members
from starboard.operators.sizes import in_repeated_lookups, should_broadcast, looks_small
from starboard.session import map_concurrently
from starboard.storage.scratch import materialize, materialize_with_metric
from starboard.storage.table import Batch, Table
from starboard.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def log_step(step: str) -> None:
    log.info("starting step %s", step)


@dataclass(frozen=True)
class StarLoader:
    """A single load run. Each table gets one append, regardless of how many loads are staged.

    Attributes:
        load_time: the ``insert_date`` of every new row, in UTC.
        batch: makes the run idempotent: tables that already contain the batch are skipped.
        null_safe: store a natural key that contains a null only once, rather than once per load.
        replace_loads: replace existing facts that have the same ``load_id`` as a staged load.
        before_step: callback invoked with each step's name before it starts; it can abort the run by raising.
    """

    warehouse: Warehouse
    load_time: datetime = field(default_factory=utc_now)
    batch: Batch | None = None
    null_safe: bool = False
    replace_loads: bool = False
    before_step: Callable[[str], None] = log_step

    def create_star(self) -> None:
        """Populate the calendar if needed. The other tables are only declared and start empty."""
        create_calendar(self.warehouse, self.load_time)

    def load(
        self, staged: DataFrame, targets: Sequence[StarTable] = STAR_TABLES
    ) -> dict[StarTable, DataFrame]:
        """Load ``targets`` and the dimensions that the target facts reference. Returns the rows added to each table.

        Dimensions are written concurrently, and facts only after all dimensions have succeeded. If the documents are
        available, the output of ``to_nested_rows`` gives the same result as staged rows at a lower cost.

        Within ``repeated_lookups``, a large dimension is scanned once for the members that the batch references. All
        later steps use that subset plus the newly inserted members.
        """
        facts = [fact for fact in FACTS if fact in targets]
        required_tables = {
            *targets,
            *(dimension for fact in facts for dimension in fact.dimensions),
        }
        dimensions = [
            dimension for dimension in DIMENSIONS if dimension in required_tables
        ]
        sources = _build_source_rows(staged, [*dimensions, *facts])
        # A small load looks up few members, which is cheaper than validating the fingerprints of a whole dimension.
        dims_to_fingerprint = {
            dim
            for fact in facts
            if not looks_small(sources[fact])
            for dim in fact.dimensions
        }
        fingerprinted: dict[Dimension, DataFrame] = {}
        narrowed: dict[Dimension, DataFrame] = {}

        def load_table(target: StarTable) -> DataFrame:
            table = self.warehouse.table(target)
            if table.holds(self.batch):
                return table.read_batch(self.batch)
            self.before_step(target.name)
            if target in facts:
                return self._append_facts(
                    sources[target], target, table, fingerprinted, narrowed
                )
            source = sources[target]
            subset_dir = _write_batch_dimension_subset(sources[target], target, table)
            inserted = self._append_members(
                source, target, table, subset_dir, is_condensed=source is not staged
            )
            if subset_dir:
                narrowed[target] = table.read([subset_dir, table.version.segments[-1]])
            if target in dims_to_fingerprint:
                fingerprinted[target] = fingerprint_members(
                    narrowed[target] if subset_dir else table.read(),
                    target,
                    bool(subset_dir),
                )
            return inserted

        return map_concurrently(
            self.warehouse.spark, dimensions, load_table
        ) | map_concurrently(self.warehouse.spark, facts, load_table)

    def _append_members(
        self,
        staged: DataFrame,
        dimension: Dimension,
        table: Table,
        subset_dir: str | None,
        is_condensed: bool,
    ) -> DataFrame:
        # With one row per document, each job or advert appears about once per load.
        few_duplicates = dimension in (DIM_JOB, DIM_ADVERT) and (
            is_condensed or is_nested(staged)
        )
        existing = table.read([subset_dir]) if subset_dir else table.read()
        new_members = find_new_members(
            staged,
            existing,
            dimension,
            self.null_safe,
            few_duplicates,
            is_narrowed=bool(subset_dir),
        )
        return table.append(self._keyed(new_members, table), self.batch)

    def _append_facts(
        self,
        staged: DataFrame,
        fact: Fact,
        table: Table,
        fingerprinted: Members,
        narrowed: Members,
    ) -> DataFrame:
        members = {
            **self.warehouse.members(fact.dimensions),
            **narrowed,
            **fingerprinted,
        }
        calendar = get_custom_calendar(self.warehouse)
        new_facts = self._keyed(
            build_fact_rows(
                staged, fact, members, calendar, by_load=True, narrowed=narrowed
            ),
            table,
        )
        # Commit atomically, so readers see either a load's old facts or its new ones, never both or neither.
        with table.one_step():
            if self.replace_loads:
                delete_loads(table, staged)
            return table.append(new_facts, self.batch)

    def _keyed(self, df: DataFrame, table: Table) -> DataFrame:
        keyed = with_unique_keys(df, table.key, above=table.highest_key())
        return keyed.withColumn("insert_date", timestamp_ntz_literal(self.load_time))


def delete_loads(table: Table, source: DataFrame) -> None:
    """Delete rows whose ``load_id`` appears in ``source``. Only files that contain such rows are rewritten."""
    if table.is_new:
        return
    id_range = F.struct(F.min("load_id"), F.max("load_id"))
    load_ids, (min_id, max_id) = materialize_with_metric(
        source.select("load_id").distinct(), id_range
    )
    # Facts are clustered by load, so this filter skips most files using their Parquet statistics.
    is_in_range = F.col("load_id").between(min_id, max_id)
    table.rewrite(
        where=lambda df: lookup(
            df.filter(is_in_range), load_ids, ["load_id"], "left_semi"
        ),
        change=lambda df: lookup(df, load_ids, ["load_id"], "left_anti"),
    )


def _write_batch_dimension_subset(
    staged: DataFrame, dimension: Dimension, table: Table
) -> str | None:
    """Write the existing members that the batch references and return the output directory.

    Returns None outside ``repeated_lookups``, or if the table is small enough to broadcast.
    """
    if not in_repeated_lookups(table.spark) or should_broadcast(table.read()):
        return None
    return table.excerpt(
        lambda existing: get_referenced_members(staged, existing, dimension)
    )


def _build_source_rows(
    staged: DataFrame, targets: Sequence[StarTable]
) -> dict[StarTable, DataFrame]:
    """Return the source DataFrame for each target table.

    Staging repeats a document for each of its applicants. A large load is deduplicated once for all the tables
    without applicant data, so that they do not each scan the duplicates.
    """
    sources = dict.fromkeys(targets, staged)
    document_tables = [target for target in targets if target.is_per_document]
    if is_nested(staged):
        return sources | {
            dim: explode_applicants(staged)
            for dim in DIMENSIONS
            if not dim.is_per_document
        }
    if len(document_tables) > 1 and not looks_small(staged):
        columns = dict.fromkeys(
            column for target in document_tables for column in target.staged
        )
        documents = materialize(
            staged.select("load_id", *columns).distinct(), compression="zstd"
        )
        sources |= dict.fromkeys(document_tables, documents)
    return sources
