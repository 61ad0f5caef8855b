"""Comparing JSON texts with a declared schema, field by field."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from starboard.functions.columns import let
from starboard.functions.strict_json import may_exceed_limits, parse_json_variant
from starboard.sources.exact_json import (
    UNKNOWN,
    WRONG_TYPE,
    try_parse_object,
    find_schema_violations,
    replace_lone_surrogates,
    type_name,
)
from starboard.sources.file_tasks import Record
from starboard.sources.files import map_records


def find_schema_issues(text: Column, schema: StructType) -> Column:
    """The distinct ``(field_path, issue)`` pairs of one JSON object; null if the text is anything else.

    An issue is ``unknown`` for a field that parsing would drop, and ``wrong_type`` for a value that would
    make it fail. The schema may hold structs, arrays, integers and strings, which take any value.
    """

    def exactly(texts: pa.Array) -> pa.Array:
        issues = [
            None if line is None else _exact_issues(line, schema)
            for line in texts.to_pylist()
        ]
        return pa.array(
            issues,
            pa.list_(pa.struct({"field_path": pa.string(), "issue": pa.string()})),
        )

    is_extreme = may_exceed_limits(text)
    exact = F.arrow_udf(exactly, "array<struct<field_path: string, issue: string>>")
    return F.array_distinct(
        F.coalesce(
            exact(F.when(is_extreme, text.cast("binary"))), _native_issues(text, schema)
        )
    )


def extract_undeclared_values(lines: DataFrame, schema: StructType) -> DataFrame:
    """One row per leaf at or beneath an undeclared field of each ``line_text`` that fits the schema.

    ``field_path`` is a JSON Pointer, and ``value_text`` a string's content or a number or boolean as written.
    Lines that plainly have no such field, or do not fit, never leave the JVM.
    """
    kinds = F.array_distinct(_native_issues(F.col("line_text"), schema)["issue"])
    suspects = lines.filter(F.coalesce(kinds == F.array(F.lit(UNKNOWN)), F.lit(True)))
    columns = "load_id string, line_no bigint, field_path string, value_type string, value_text string"
    texts = suspects.selectExpr("load_id", "line_no", "binary(line_text) AS text")
    return map_records(texts, partial(_undeclared_leaves, schema), columns)


def _undeclared_leaves(schema: StructType, line: Record) -> Iterator[Record]:
    found = list(find_schema_violations(try_parse_object(line["text"]), schema))
    waiting = (
        [(path, value) for path, _, value in found]
        if all(each.problem == UNKNOWN for each in found)
        else []
    )
    while waiting:
        path, value = waiting.pop()
        if value and isinstance(value, dict | list):
            children = value.items() if isinstance(value, dict) else enumerate(value)
            waiting += [((*path, step), child) for step, child in children]
            continue
        text = (
            str(value).lower()
            if isinstance(value, bool)
            else replace_lone_surrogates(value) if isinstance(value, str) else None
        )
        pointer = "".join(
            f"/{str(step).replace('~', '~0').replace('/', '~1')}" for step in path
        )
        yield {
            "field_path": replace_lone_surrogates(pointer),
            "value_type": type_name(value),
            "value_text": text,
        }


def _exact_issues(text: bytes, schema: StructType) -> list[tuple[str, str]] | None:
    if (document := try_parse_object(text)) is None:
        return None
    return [
        (
            replace_lone_surrogates(
                "".join("[]" if isinstance(step, int) else f".{step}" for step in path)[
                    1:
                ]
            ),
            problem if problem == UNKNOWN else WRONG_TYPE,
        )
        for path, problem, _ in find_schema_violations(document, schema)
    ]


def _native_issues(text: Column, schema: StructType) -> Column:
    return let(
        _as_object(parse_json_variant(text)),
        lambda fields: _object_issues(fields, schema, ""),
    )


def _object_issues(fields: Column, schema: StructType, prefix: str) -> Column:
    undeclared = F.array_except(F.map_keys(fields), F.lit(schema.names))
    unknown = F.transform(
        undeclared, lambda name: _issue_struct(F.concat(F.lit(prefix), name), UNKNOWN)
    )
    checked = [field for field in schema if not isinstance(field.dataType, StringType)]
    return F.concat(
        unknown,
        *(
            _value_issues(fields[field.name], field.dataType, prefix + field.name)
            for field in checked
        ),
    )


def _value_issues(value: Column, kind: DataType, path: str) -> Column:
    """Each branch gives null if the value is not of the declared kind."""
    if isinstance(kind, StructType):
        beneath = let(
            _as_object(value), lambda fields: _object_issues(fields, kind, f"{path}.")
        )
    elif isinstance(kind, ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        beneath = F.flatten(
            F.transform(
                items, lambda item: _value_issues(item, kind.elementType, f"{path}[]")
            )
        )
    else:
        is_integer = F.schema_of_variant(value) == "BIGINT"
        beneath = F.when(
            is_integer
            & F.isnotnull(F.try_variant_get(value, "$", kind.simpleString())),
            F.array(),
        )
    is_absent = F.isnull(value) | F.is_variant_null(value)
    return F.when(is_absent, F.array()).otherwise(
        F.coalesce(beneath, F.array(_issue_struct(F.lit(path), WRONG_TYPE)))
    )


def _as_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _issue_struct(path: Column, issue: str) -> Column:
    return F.struct(path.alias("field_path"), F.lit(issue).alias("issue"))
