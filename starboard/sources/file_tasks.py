"""File operations that Spark has no source or sink for, designed to run inside ``mapInArrow`` tasks.

No operation loads a full listing or an entire large file into memory. All are idempotent, so task retries are
safe.
"""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]
Record = dict[str, Any]

LISTING = pa.schema(
    {"file_name": pa.string(), "size_bytes": pa.int64(), "modified_second": pa.int64()}
)

# Keep batches small: rows use several times more memory as Python objects, and each worker retains its peak memory.
_BATCH_ROWS = 1_000
_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class Folder:
    """A folder accessible from tasks, addressed by URI or by ``bucket/key`` with the session's ``s3_options``."""

    location: str
    s3_options: Mapping[str, Any] | None = field(default=None, repr=False)

    @property
    def is_mounted(self) -> bool:
        return self.location.startswith("file:")

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        if self.s3_options is None:
            return fs.FileSystem.from_uri(self.location)
        return fs.S3FileSystem(**self.s3_options), self.location

    @property
    def store(self) -> fs.FileSystem:
        return self._opened[0]

    def path(self, name: str = "") -> str:
        return posixpath.join(self._opened[1], name.lstrip("/"))

    def read(self, name: str, compression: str | None = None) -> BinaryIO:
        return io.BufferedReader(
            self.store.open_input_stream(self.path(name), compression), 2**20
        )

    def write(self, name: str) -> pa.NativeFile:
        return self.store.open_output_stream(self.path(name), compression=None)

    def describe(self, name: str) -> Record | None:
        """Return the file's listing record, or ``None`` if there is no such file."""
        file_info = self.store.get_file_info(self.path(name))
        return (
            dict(
                zip(LISTING.names, (name, file_info.size, file_info.mtime_ns // 10**9))
            )
            if file_info.is_file
            else None
        )


def for_each_record(
    action: Callable[[Record], Iterable[Record]], schema: pa.Schema, batches: Batches
) -> Batches:
    """Apply ``action`` to each input record and yield the results in batches of bounded size.

    Columns missing from a result are copied from its input record.
    """
    column_names, rows, n_bytes = schema.names, [], 0
    for record in (
        record
        for batch in batches
        for chunk in slice_by_size(batch)
        for record in chunk.to_pylist()
    ):
        for result in action(record):
            rows.append(
                {name: result.get(name, record.get(name)) for name in column_names}
            )
            n_bytes += sum(
                len(value)
                for value in rows[-1].values()
                if isinstance(value, bytes | str)
            )
            if len(rows) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def slice_by_size(
    values: pa.RecordBatch | pa.Array,
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Yield zero-copy slices in order, each within the batch limits or containing a single row."""
    if len(values) <= 1 or (
        len(values) <= _BATCH_ROWS and values.nbytes <= _BATCH_BYTES
    ):
        yield values
    else:
        yield from slice_by_size(values[: len(values) // 2])
        yield from slice_by_size(values[len(values) // 2 :])


def list_share(
    folder: Folder, recursive: bool, n_shares: int, share: Record
) -> Iterator[Record]:
    """List one hash partition of a mounted folder. Scans names lazily and fetches metadata only for that partition."""

    def iter_file_names(prefix: str) -> Iterator[str]:
        with os.scandir(folder.path(prefix)) as entries:
            for entry in entries:
                if recursive and entry.is_dir():
                    yield from iter_file_names(f"{prefix}{entry.name}/")
                elif zlib.crc32(os.fsencode(entry.name)) % n_shares == share["id"]:
                    yield prefix + entry.name

    return filter(
        None,
        map(
            folder.describe, iter_file_names("") if os.path.isdir(folder.path()) else ()
        ),
    )


def look_up(folder: Folder, file: Record) -> Iterator[Record]:
    return filter(None, [folder.describe(file["file_name"])])


def checksum(folder: Folder, file: Record) -> Iterator[Record]:
    with folder.read(file["file_name"]) as stream:
        yield {"sha256": hashlib.file_digest(stream, "sha256").hexdigest()}


def write(root: Folder, file: Record) -> Iterator[Record]:
    path = file["file_path"]
    if ".." in path.split("/"):
        raise ValueError(f"{path!r} would lie outside {root.location}")
    folder, name = posixpath.split(root.path(path))
    root.store.create_dir(folder)
    if name:
        with root.write(path) as stream:
            stream.write(file["content"])
    yield {}


def move(source: Folder, target: Folder, file: Record) -> Iterator[Record]:
    name = file["file_name"]
    if not file["is_wanted"]:
        yield {"moved": False}
    elif (source_metadata := source.describe(name)) is None:
        yield {
            "moved": (target.describe(name) or {}).get("size_bytes")
            == file["size_bytes"]
        }
    elif source_metadata.items() <= file.items():
        source.store.move(source.path(name), target.path(name))
        yield {"moved": True}
    else:
        yield {"moved": False}
