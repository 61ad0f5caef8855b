"""A Parquet table with atomic, idempotent writes.

Spark's plain ``append`` and ``overwrite`` offer neither guarantee: a job that fails mid-commit leaves partial
output visible, and a rerun duplicates it. Here each write goes to a new folder, called a *segment*, and becomes
visible only once it is listed in a small, versioned JSON manifest::

    fact_job_advert/segment-<id>/part-*.parquet
    fact_job_advert/_versions/0000000007.json

Files are never modified or deleted, so a DataFrame read before a write remains valid afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starboard.storage.paths import UNPUBLISHED_WRITE_OPTIONS, StorePath, escape_globs
from starboard.storage.scratch import new_scratch_path

Transform = Callable[[DataFrame], DataFrame]

SMALL_SEGMENT_BYTES = 32 * 2**20

# A segment's files are tracked only by slot (a hash bucket of the file name), so no file list is collected or stored.
_FILE_SLOT_EXPR = "crc32(_metadata.file_name) % 65536"
_SEGMENT_NAME_PATTERN = r"(?s).*/(segment-[0-9a-f]{32})(?:/|$)"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has modified the table since it was opened. No part of the rejected write is visible."""


class Batch(NamedTuple):
    """One unit of work of a recurring job. Batch numbers increase monotonically per job."""

    job: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a snapshot of a table.

    ``retired`` maps each segment to the slots whose files were rewritten. ``generation`` counts the writes that
    updated or deleted rows.
    """

    schema: dict | None = None
    segments: list[str] = field(default_factory=list)
    number: int = 0
    highest_key: int | None = None
    last_batches: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    retired: dict[str, list[int]] = field(default_factory=dict)
    generation: int = 0


class Table:
    """A snapshot of a table taken when it was opened, plus the writes made through this instance.

    ``initial`` provides the version used until the first write. ``key`` is the surrogate key column, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: Callable[[], TableVersion],
        key: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self._is_deferring = False
        latest_manifest = StorePath(spark, f"{folder}/_versions").last_match(
            f"{'[0-9]' * 10}.json"
        )
        manifest_json = (
            latest_manifest
            and StorePath(spark, f"{folder}/_versions/{latest_manifest}").read_text()
        )
        self.version = (
            TableVersion(**json.loads(manifest_json)) if latest_manifest else initial()
        )

    @property
    def schema(self) -> StructType:
        if self.version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        return StructType.fromJson(self.version.schema)

    @property
    def is_new(self) -> bool:
        """Whether the table has no segments, either from writes or from pre-existing files."""
        return not self.version.segments

    def read(self, segments: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given segments."""
        return reduce(
            _union, self._scans(self.version.segments if segments is None else segments)
        )

    def read_since(self, since_version: TableVersion) -> DataFrame:
        """Read the rows written after ``since_version``, scanning only the new segments."""
        return self.read(
            [
                path
                for path in self.version.segments
                if path not in since_version.segments
            ]
        )

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by ``batch``, which must be its job's latest batch."""
        last_batch = self.version.last_batches[batch.job]
        if last_batch["number"] != batch.number:
            raise LookupError(
                f"{self.folder} is at batch {last_batch['number']}, not at {batch}"
            )
        return self.read([last_batch["segment"]])

    def excerpt(self, where: Transform) -> str:
        """Copy the rows matching ``where`` to scratch space and return a path that ``read`` accepts as a segment."""
        scratch_path = new_scratch_path(self.spark, "excerpt")
        where(self.read()).write.options(**UNPUBLISHED_WRITE_OPTIONS).parquet(
            scratch_path, compression="zstd"
        )
        return scratch_path

    def next_batch(self, job: str) -> Batch:
        """Return the job's next uncommitted batch."""
        return Batch(
            job, self.version.last_batches.get(job, {"number": -1})["number"] + 1
        )

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number < self.next_batch(batch.job).number

    def highest_key(self) -> int:
        """Return the highest surrogate key ever stored, or 0 if none. Only pre-existing files need a one-time scan."""
        if self.version.highest_key is None:
            max_key = (
                None if self.is_new else self.read().agg(F.max(self.key)).first()[0]
            )
            self.version = replace(self.version, highest_key=max_key or 0)
        return self.version.highest_key

    def declare(self, schema: StructType) -> None:
        """Create the table if needed and add any missing columns. New columns are null in existing rows."""
        current_schema = StructType() if self.version.schema is None else self.schema
        if new_columns := [
            column
            for column in schema.toNullable()
            if column.name not in current_schema.names
        ]:
            with self.one_step():
                self.version = replace(
                    self.version,
                    schema=StructType([*current_schema, *new_columns]).jsonValue(),
                )

    def note(self, notes: Mapping[str, Any]) -> None:
        """Merge small JSON-serializable values into the table metadata."""
        with self.one_step():
            self.version = replace(self.version, notes={**self.version.notes, **notes})

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append ``df`` unless ``batch`` is already committed. Return the written rows."""
        return self._write(df, self.version.segments, batch)

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``, saving ``notes`` in the same commit. Return the written rows."""
        if self.holds(batch):
            return self.read_batch(batch)
        with self.one_step():
            self.version = replace(self.version, generation=self.version.generation + 1)
            self.note(notes or {})
            return self._write(df, [], batch, partition_by)

    def rewrite(self, where: Transform, change: Transform) -> None:
        """Apply ``change`` to the files containing rows that match ``where`` (copy-on-write), skipping the rest.

        In a segment with many files, a few others may hash to the same slots, and ``change`` applies to those too.
        """
        affected_slots = self._slots_with_rows(self.version.segments, where)
        if not affected_slots:
            return
        affected_dfs = (
            self.read([path]).filter(
                f"{_FILE_SLOT_EXPR} IN ({', '.join(map(str, slots))})"
            )
            for path, slots in affected_slots.items()
        )
        updated_df = change(reduce(_union, affected_dfs))
        prev_retired = self.version.retired
        retired = prev_retired | {
            path: sorted([*prev_retired.get(path, ()), *slots])
            for path, slots in affected_slots.items()
        }
        with self.one_step():
            if self.key:
                self.highest_key()
            self.version = replace(
                self.version, retired=retired, generation=self.version.generation + 1
            )
            empty_segments = {
                path for path in affected_slots if self.read([path]).isEmpty()
            }
            self._write(
                updated_df,
                [path for path in self.version.segments if path not in empty_segments],
            )

    def compact(self, below_bytes: int = SMALL_SEGMENT_BYTES) -> None:
        """Merge the small segments created by frequent appends. Large segments are not read."""
        small_segments = {
            path
            for path in self.version.segments
            if StorePath(self.spark, path).size() < below_bytes
        }
        if len(small_segments) > 1:
            large_segments = [
                path for path in self.version.segments if path not in small_segments
            ]
            self._write(
                self.read(sorted(small_segments)).hint("rebalance"), large_segments
            )

    @contextmanager
    def one_step(self) -> Iterator[None]:
        """Run the block as a transaction: commit its writes atomically on exit, or roll them back on error."""
        if self._is_deferring:
            yield
            return
        committed_version, self._is_deferring = self.version, True
        try:
            yield
            committed_version = self._publish(
                replace(self.version, number=committed_version.number + 1)
            )
        finally:
            self.version, self._is_deferring = committed_version, False

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned segments, which a retention policy can delete while no job is running."""
        last_batch_segments = [
            batch["segment"] for batch in self.version.last_batches.values()
        ]
        used_names = {
            part
            for path in (*self.version.segments, *last_batch_segments)
            for part in path.split("/")
        }
        names = StorePath(self.spark, self.folder).child_names()
        return [
            f"{self.folder}/{name}"
            for name in names
            if name.startswith("segment-") and name not in used_names
        ]

    def _scans(self, segments: Sequence[str]) -> list[DataFrame]:
        """Build one scan for all intact segments and one per segment with retired files, which Spark prunes unread."""
        reader = self.spark.read.schema(self.schema)
        retired = self.version.retired
        scans = [
            reader.parquet(escape_globs(path)).filter(
                f"{_FILE_SLOT_EXPR} NOT IN ({', '.join(map(str, retired[path]))})"
            )
            for path in segments
            if path in retired
        ]
        intact_paths = [escape_globs(path) for path in segments if path not in retired]
        return (
            [reader.parquet(*intact_paths), *scans]
            if intact_paths or not scans
            else scans
        )

    def _slots_with_rows(
        self, segments: Sequence[str], where: Transform
    ) -> dict[str, list[int]]:
        metadata_exprs = "_metadata.file_path AS _file", f"{_FILE_SLOT_EXPR} AS _slot"
        matched_df = where(
            reduce(
                _union,
                (
                    scan.selectExpr("*", *metadata_exprs)
                    for scan in self._scans(segments)
                ),
            )
        )
        files_df = matched_df.select("_file", "_slot").distinct()
        slots = dict(
            files_df.groupBy(F.regexp_extract("_file", _SEGMENT_NAME_PATTERN, 1))
            .agg(F.collect_set("_slot"))
            .collect()
        )
        # Pre-existing files form the only unnamed segment, keyed by the empty string.
        segment_names = {
            path: match[1] if (match := re.match(_SEGMENT_NAME_PATTERN, path)) else ""
            for path in segments
        }
        return {
            path: slots[name] for path, name in segment_names.items() if name in slots
        }

    def _write(
        self,
        df: DataFrame,
        retained_segments: Sequence[str],
        batch: Batch | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        if self.holds(batch):
            return self.read_batch(batch)
        if retained_segments or self.key:
            df = self._conformed(df)
        segment = f"{self.folder}/segment-{uuid4().hex}"
        highest_key = self._save(df, segment, partition_by)
        batch_progress = (
            {batch.job: {"number": batch.number, "segment": segment}} if batch else {}
        )
        with self.one_step():
            self.version = replace(
                self.version,
                schema=df.schema.toNullable().jsonValue(),
                segments=[*retained_segments, segment],
                highest_key=highest_key,
                last_batches={**self.version.last_batches, **batch_progress},
                retired={
                    path: slots
                    for path, slots in self.version.retired.items()
                    if path in retained_segments
                },
            )
        return self.read([segment])

    def _conformed(self, df: DataFrame) -> DataFrame:
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.folder} takes the columns {expected_dtypes}, not {dict(df.dtypes)}"
            )
        return df.to(self.schema)

    def _save(
        self, df: DataFrame, segment: str, partition_by: Sequence[str]
    ) -> int | None:
        """Write a segment and return the table's new highest surrogate key, or ``None`` if it has no key column."""
        observation = Observation()
        if self.key:
            df = df.observe(
                observation,
                F.expr(f"greatest(max({self.key}), {self.highest_key()}L) AS key"),
            )
        df.write.options(**UNPUBLISHED_WRITE_OPTIONS).partitionBy(
            *partition_by
        ).parquet(segment, compression="zstd")
        return observation.get["key"] if self.key else None

    def _publish(self, version: TableVersion) -> TableVersion:
        staged_manifest = StorePath(
            self.spark, f"{self.folder}/_draft-{uuid4().hex}.json"
        )
        staged_manifest.write_text(json.dumps(asdict(version), indent=1))
        try:
            staged_manifest.publish_as(self._version_file(version.number))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder} was changed by another run"
            ) from error
        return version

    def _version_file(self, version_number: int) -> StorePath:
        return StorePath(
            self.spark, f"{self.folder}/_versions/{version_number:010d}.json"
        )


def _union(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.union(second)
