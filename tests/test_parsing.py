"""Tests for strict JSON parsing, schema drift detection and schema inference. The malformed inputs are synthetic."""

from __future__ import annotations

import io
import json
import random

import pytest
from pyspark.sql import functions as F

from starboard.model import DOCUMENT
from starboard.sources import exact_json
from starboard.sources.documents import validate_files, parse_lines
from starboard.sources.drift import find_schema_issues, extract_undeclared_values
from starboard.sources.inference import infer_file_schemas
from tests.awkward import EDGE_CASE_JSON_TEXTS
from tests.support import make_df, physical_plan, make_posting, collect_rows

NON_STANDARD_JSON = [
    '{"x": NaN}',
    '{"x": -Infinity}',
    '{"x": 1,}',
    '{"x": 01}',
    '{"x": "a\tb"}',
    '{"x": "\\q"}',
    "{x: 1}",
]
NON_STANDARD_JSON += [
    "{} // note",
    "﻿{}",
    "{}\x0c",
    "{}}}",
    '{}}, "x": {"y": null',
    "[{}]]",
    "[{},]",
    "{}, {}",
]
NON_STANDARD_JSON += [
    '{"id":"a"},"_end_of_value_":null}} junk',
    '{},"_end_of_value_"] junk',
]
MALFORMED = object()

# Values that a parser might normalize when re-serializing them.
VERBATIM_JSON_VALUES = [
    "1.10",
    "1e2",
    "1E+999",
    "-0",
    "12345678901234567890.5",
    "9" * 5000,
    '{"a": [1.0,  "\\u00e9"]}',
    "true",
]
DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100


def make_files_df(spark, contents):
    rows = [
        (str(index), len(content), 0, content) for index, content in enumerate(contents)
    ]
    return make_df(
        spark,
        rows,
        "file_name string, size_bytes long, modified_second long, content binary",
    )


def loads(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return MALFORMED


def matches_type(value, data_type) -> bool:
    type_name = data_type.typeName()
    if value is None or type_name == "string":
        return True
    if type_name == "struct":
        return isinstance(value, dict) and all(
            matches_type(value.get(field.name), field.dataType) for field in data_type
        )
    if type_name == "array":
        return isinstance(value, list) and all(
            matches_type(item, data_type.elementType) for item in value
        )
    limit = 2**31 if type_name == "integer" else 2**63
    return type(value) is int and -limit <= value < limit


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return hand-picked JSON edge cases and random mutations of valid documents."""
    rng = random.Random(3)
    valid_texts = [
        json.dumps(make_posting(applicants=["Ada", "Bo"])),
        json.dumps([make_posting(), {"applicants": [None]}]),
    ]
    tokens = [*'{}[]",:\\ \n-.e0', "", "null", "true", "[]", "{}", '""', "99999999999"]

    def mutate(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        return (
            text[:start]
            + rng.choice(tokens)
            + text[start + rng.choice([0, 1, 2, 10]) :]
        )

    return [
        *EDGE_CASE_JSON_TEXTS,
        *NON_STANDARD_JSON,
        *(mutate(rng.choice(valid_texts)) for _ in range(4000)),
    ]


def test_file_validation_matches_standard_parser(spark, texts):
    def get_expected_verdict(text):
        value = loads(text)
        documents = value if isinstance(value, list) else [value]
        if value is MALFORMED:
            return ("malformed" if text.strip(" \t\r\n") else "empty"), None
        if all(
            document is not None and matches_type(document, DOCUMENT)
            for document in documents
        ):
            return "ok", len(documents)
        return "misfit", None

    validated_df = validate_files(
        make_files_df(spark, [text.encode() for text in texts])
    )
    verdicts = collect_rows(validated_df.select("file_name", "verdict", "n_documents"))
    assert {texts[int(name)]: tuple(rest) for name, *rest in verdicts} == {
        text: get_expected_verdict(text) for text in texts
    }
    assert {verdict for _, verdict, _ in verdicts} == {
        "ok",
        "empty",
        "malformed",
        "misfit",
    }


def test_line_is_corrupt_unless_single_object_matching_schema(spark, texts):
    parsed_df = parse_lines(
        make_df(spark, enumerate(texts), "line_no long, line_text string")
    )
    assert dict(collect_rows(parsed_df.select("line_no", "corrupt_record"))) == {
        line_no: (
            None
            if isinstance(loads(text), dict) and matches_type(loads(text), DOCUMENT)
            else text
        )
        for line_no, text in enumerate(texts)
        if text.strip(" \t\r\n")
    }
    assert (
        parsed_df.filter("corrupt_record IS NOT NULL")
        .dropna("all", subset=DOCUMENT.names)
        .isEmpty()
    )


def test_schema_drift_reports_wrong_type_exactly_when_parsing_fails(spark, texts):
    lines_df = make_df(spark, [(text,) for text in texts], "text string")
    has_wrong_type = F.array_contains(
        find_schema_issues(F.col("text"), DOCUMENT)["issue"], "wrong_type"
    )
    assert dict(collect_rows(lines_df.select("text", has_wrong_type))) == {
        text: (
            not matches_type(loads(text), DOCUMENT)
            if isinstance(loads(text), dict)
            else None
        )
        for text in texts
    }


def test_parsed_values_match_standard_parser(spark, texts):
    def apply_schema(value, data_type):
        if value is None or data_type.typeName() in ("integer", "long"):
            return value
        if data_type.typeName() == "struct":
            return {
                field.name: apply_schema(value.get(field.name), field.dataType)
                for field in data_type
            }
        return (
            [apply_schema(item, data_type.elementType) for item in value]
            if data_type.typeName() == "array"
            else value
        )

    def values_match(actual, expected) -> bool:
        if isinstance(actual, dict):
            return all(values_match(actual[name], expected[name]) for name in expected)
        if isinstance(actual, list):
            return all(
                values_match(*pair) for pair in zip(actual, expected, strict=True)
            )
        return (
            actual == expected
            or isinstance(actual, str)
            and not isinstance(expected, str)
            and loads(actual) == expected
        )

    valid_df = validate_files(
        make_files_df(spark, [text.encode() for text in texts])
    ).filter("verdict = 'ok'")
    for name, documents in collect_rows(valid_df.select("file_name", "documents")):
        value = loads(texts[int(name)])
        assert values_match(
            documents,
            [
                apply_schema(doc, DOCUMENT)
                for doc in (value if isinstance(value, list) else [value])
            ],
        )


def test_non_string_values_in_string_fields_are_preserved_verbatim(spark):
    templates = [
        '{"id": %s}',
        '{"\\u0069d"\n:\t%s}',
        '{"adverts": {"status": %s}}',
        '{"applicants": [{"lastName": %s}]}',
    ]
    cases = [
        (template % value, value)
        for template in templates
        for value in (*VERBATIM_JSON_VALUES, DEEPLY_NESTED_JSON)
    ]
    value_expr = "coalesce(id, adverts.status, applicants[0].lastName)"
    files_df = validate_files(
        make_files_df(spark, [f"[{text}]".encode() for text, _ in cases])
    ).select(F.inline("documents"))
    lines_df = parse_lines(
        make_df(spark, [(text,) for text, _ in cases], "line_text string")
    )
    for parsed_df in (files_df, lines_df):
        assert collect_rows(parsed_df.selectExpr(value_expr)) == [
            (value,) for _, value in cases
        ]


def test_long_numbers_and_deep_nesting_are_accepted_by_all_parsers(spark):
    texts = [f'{{"x": {"9" * 5000}}}', f'{{"x": {DEEPLY_NESTED_JSON}}}']
    files_df = make_files_df(spark, [text.encode() for text in texts])
    assert collect_rows(validate_files(files_df).select("verdict")) == [
        ("ok",),
        ("ok",),
    ]
    assert [
        row[2] for row in collect_rows(infer_file_schemas(files_df)) if row[1] == "x"
    ] == ["double", "array"]
    issues_df = files_df.select(
        find_schema_issues(F.col("content").cast("string"), DOCUMENT)
    )
    assert collect_rows(issues_df) == [([{"field_path": "x", "issue": "unknown"}],)] * 2


def test_excessive_nesting_is_reported_as_unreadable(spark):
    files_df = make_files_df(
        spark, [b'{"x": ' + b"[" * 200_000 + b"]" * 200_000 + b"}"]
    )
    assert collect_rows(validate_files(files_df).select("verdict")) == [("unreadable",)]
    assert collect_rows(infer_file_schemas(files_df)) == [("0", "", "unreadable")]


def test_stream_validation_is_independent_of_chunk_size(texts, monkeypatch):
    def validate_texts() -> list[tuple]:
        return [
            exact_json.validate_file(io.BytesIO(text.encode()), DOCUMENT)
            for text in [*texts, '["é😀", 1.5e+10]']
        ]

    expected = validate_texts()
    monkeypatch.setattr(exact_json, "READ_BYTES", 3)
    assert validate_texts() == expected


def test_undeclared_values_are_extracted_as_one_row_per_leaf(spark):
    texts = [
        '{"pay": {"a/b~": 1.10, "": [[], {}, null]}, "title": {"x": 1}, "applicants": [null, {"Age": "\\u00e9"}]}',
        '{"adverts": {"remote": false}}',
        '{"lost": 1, "adverts": 7}',
        '[{"lost": 1}]',
        '{"lost": 1',
        json.dumps(make_posting()),
    ]
    lines_df = make_df(
        spark,
        [("a", *line) for line in enumerate(texts)],
        "load_id string, line_no long, line_text string",
    )
    assert sorted(
        row[1:] for row in collect_rows(extract_undeclared_values(lines_df, DOCUMENT))
    ) == [
        (0, "/applicants/1/Age", "string", "é"),
        (0, "/pay//0", "array", None),
        (0, "/pay//1", "object", None),
        (0, "/pay//2", "null", None),
        (0, "/pay/a~1b~0", "number", "1.10"),
        (1, "/adverts/remote", "boolean", "false"),
    ]


def test_invalid_utf8_is_reported_as_malformed(spark):
    content = '{"city": "Orléans"}'.encode("latin-1")
    assert collect_rows(
        validate_files(make_files_df(spark, [content])).select("verdict", "content")
    ) == [("malformed", content)]


def test_filtering_parsed_lines_does_not_reparse_json(spark, awkward_dir):
    parsed_df = parse_lines(spark.read.parquet(f"{awkward_dir}/posting_lines.parquet"))
    assert (
        physical_plan(parsed_df.filter("id = 'j1' AND corrupt_record IS NULL")).count(
            "from_json"
        )
        == 1
    )


def test_schema_inference_widens_numbers_and_uses_string_for_mixed_types(spark):
    documents = [
        {
            "big": 1,
            "real": 1,
            "mixed": {"a": 1},
            "none": None,
            "flag": True,
            "list": [],
            "a.b": 1,
            "a": {"b": 2.5},
        },
        {"big": 2**63, "real": 1e2, "mixed": [1], "Flag": 0, "deep": [[{"x": "y"}]]},
    ]
    contents = [json.dumps(documents).encode(), b'{"x": NaN}', b"[1]", b"\xff"]
    assert sorted(
        collect_rows(
            infer_file_schemas(make_files_df(spark, contents)).drop("file_name")
        )
    ) == [
        ("Flag", "bigint"),
        ("a", "struct"),
        ("a.b", "double"),
        ("big", "double"),
        ("deep", "array"),
        ("deep[]", "array"),
        ("deep[][]", "struct"),
        ("deep[][].x", "string"),
        ("flag", "boolean"),
        ("list", "array"),
        ("list[]", "string"),
        ("mixed", "string"),
        ("none", "string"),
        ("real", "double"),
    ]
