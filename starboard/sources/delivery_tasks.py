"""Executor-side functions for processing individual landing files and parsing JSON exactly."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import Any
from uuid import uuid4

from pyspark.sql.types import StructType

from starboard.sources import exact_json
from starboard.sources.exact_json import (
    MISFIT,
    OK,
    JsonReadError,
    find_schema_errors,
    validate_file,
    read_documents,
)
from starboard.sources.file_tasks import Folder, Record


def read_parts(
    folder: Folder, schema: StructType, part_bytes: int, file: Record
) -> Iterator[Record]:
    """Yield a file's ``content``. Large files are validated as a stream, then split into JSON arrays of documents.

    Yields nothing if the file was removed after it was listed.
    """
    file_name = file["file_name"]
    try:
        stream = folder.read(file_name)
    except FileNotFoundError:
        return
    with stream:
        if file["size_bytes"] <= part_bytes:
            yield {"content": stream.read()}
            return
        validation = dict(
            zip(("verdict", "reason", "n_documents"), validate_file(stream, schema)),
            n_earlier=0,
        )
    if validation["verdict"] != OK:
        yield {"streamed": validation}
        return
    with folder.read(file_name) as stream:
        for chunk in _chunk_by_size(
            (raw_json.encode() for raw_json, _ in read_documents(stream)), part_bytes
        ):
            yield {"content": b"[" + b",".join(chunk) + b"]", "streamed": validation}
            validation = validation | {
                "n_earlier": validation["n_earlier"] + len(chunk)
            }


def parse_exact_json(content: bytes, schema: StructType) -> Record:
    verdict, reason, _ = validate_file(io.BytesIO(content), schema)
    if verdict != OK:
        return {"verdict": verdict, "reason": reason}
    raw_documents = (raw_json for raw_json, _ in read_documents(io.BytesIO(content)))
    return {
        "verdict": OK,
        "documents": [
            exact_json.parse_as_type(raw_json, schema) for raw_json in raw_documents
        ],
    }


def list_faults(folder: Folder, schema: StructType, file: Record) -> Iterator[Record]:
    if file["verdict"] != MISFIT:
        yield {"problem": file["verdict"], "message": file["reason"]}
        return
    with folder.read(file["file_name"]) as stream:
        for doc_no, (_, document) in enumerate(read_documents(stream), 1):
            for violation in find_schema_errors(document, schema):
                yield {
                    "doc_no": doc_no,
                    "field_path": violation.field_path,
                    "problem": violation.problem,
                    "found_type": exact_json.type_name(violation.value),
                    "message": violation.describe(doc_no),
                }


def salvage(
    landing: Folder, rejected: Folder, schema: StructType, file: Record
) -> Iterator[Record]:
    """Quarantine an invalid file in ``rejected``, leaving any recoverable valid documents in ``landing``.

    Safe to retry: the final step is a single rename, and missing or valid files are skipped.
    """
    file_name = file["file_name"]
    if landing.describe(file_name) is None:
        return
    with landing.read(file_name) as stream:
        if validate_file(stream, schema)[0] == OK:
            return
    valid_documents = (
        raw_json
        for raw_json, document in _read_complete_objects(landing, file_name)
        if not any(find_schema_errors(document, schema))
    )
    if first_document := next(valid_documents, None):
        temp_name = f".draft-{uuid4().hex}"
        with rejected.write(temp_name) as stream:
            stream.write(f"[\n{first_document}".encode())
            stream.writelines(f",\n{raw_json}".encode() for raw_json in valid_documents)
            stream.write(b"\n]\n")
        landing.store.copy_file(landing.path(file_name), rejected.path(file_name))
        landing.store.move(rejected.path(temp_name), landing.path(file_name))
    else:
        landing.store.move(landing.path(file_name), rejected.path(file_name))
    yield {}


def count_objects(folder: Folder, file: Record) -> Iterator[Record]:
    yield {"n_found": sum(1 for _ in _read_complete_objects(folder, file["file_name"]))}


def _read_complete_objects(folder: Folder, file_name: str) -> Iterator[tuple[str, Any]]:
    """Yield the raw JSON and value of each complete top-level object before the first parse error."""
    with folder.read(file_name) as stream, suppress(JsonReadError):
        yield from (
            (raw_json, value)
            for raw_json, value in read_documents(stream)
            if isinstance(value, dict)
        )


def _chunk_by_size(documents: Iterable[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    """Group documents into chunks by byte size. Always yields at least one chunk, which may be empty."""
    chunk, chunk_bytes = [], 0
    for document in documents:
        if chunk and chunk_bytes + len(document) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(document)
        chunk_bytes += len(document)
    yield chunk
