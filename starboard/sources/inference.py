"""Per-file schema inference.

Spark's built-in inference produces one schema for all files and merges field names that differ only in case.
Column expressions cannot traverse arbitrarily nested documents, so the traversal is done in Python.
Files are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from starboard.sources.exact_json import UNREADABLE, replace_lone_surrogates

_RESULT_COLUMNS = ["file_name", "field_path", "inferred_type"]
_UNIFORM_TYPES = {dict: "struct", list: "array", bool: "boolean"}


def infer_file_schemas(files_df: DataFrame) -> DataFrame:
    """Return one row per file and ``field_path`` with its ``inferred_type``, e.g. ``applicants[].age``, ``bigint``.

    Files that are not a JSON object or array of objects produce no rows. Mixed-type fields are inferred as ``string``
    and their children are omitted. A file nested thousands of levels deep produces one row of type ``unreadable``.
    """
    schema = ", ".join(f"{column} string" for column in _RESULT_COLUMNS)
    return files_df.select("file_name", "content").mapInArrow(
        _infer_batch_schemas, schema
    )


def _infer_batch_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (file_name, *field)
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            )
            for field in _infer_file_schema(content.as_py())
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), names=_RESULT_COLUMNS)


def _infer_file_schema(content: bytes) -> list[tuple[str, str]]:
    try:
        # int() rejects NaN and Infinity, which are not standard JSON.
        value = json.loads(
            content.decode(), parse_int=_parse_integer, parse_constant=int
        )
    except ValueError:
        return []
    except RecursionError:
        return [("", UNREADABLE)]
    documents = value if isinstance(value, list) else [value]
    return (
        list(_infer_field_types(documents))
        if all(isinstance(document, dict) for document in documents)
        else []
    )


def _parse_integer(digits: str) -> int | float:
    """Parse long integers as floats to avoid Python's digit limit. Values outside bigint range are doubles anyway."""
    return int(digits) if len(digits) <= 20 else float(digits)


def _infer_field_types(documents: list[dict]) -> Iterator[tuple[str, str]]:
    """Yield ``(path, type)`` pairs in path order, so all values of a path are collected before its type is inferred."""
    values_by_path = _group_values_by_path(documents, "")
    pending_paths = sorted(values_by_path)
    while pending_paths:
        path = heapq.heappop(pending_paths)
        values = [value for value in values_by_path.pop(path) if value is not None]
        field_type = _infer_common_type(values)
        yield path, field_type
        if field_type in ("struct", "array"):
            children = (
                _group_values_by_path(values, f"{path}.")
                if field_type == "struct"
                else {f"{path}[]": chain(*values)}
            )
            for child_path, child_values in children.items():
                if child_path not in values_by_path:
                    heapq.heappush(pending_paths, child_path)
                values_by_path[child_path].extend(child_values)


def _group_values_by_path(objects: list[dict], prefix: str) -> defaultdict[str, list]:
    values_by_name = defaultdict(list)
    for obj in objects:
        for name, value in obj.items():
            values_by_name[name].append(value)
    values_by_path = defaultdict(list)
    for name, values in values_by_name.items():
        values_by_path[prefix + replace_lone_surrogates(name)] += values
    return values_by_path


def _infer_common_type(values: list[Any]) -> str:
    value_types = set(map(type, values))
    if value_types == {int} and -(2**63) <= min(values) and max(values) < 2**63:
        return "bigint"
    if value_types and value_types <= {int, float}:
        return "double"
    return (
        _UNIFORM_TYPES.get(value_types.pop(), "string")
        if len(value_types) == 1
        else "string"
    )
