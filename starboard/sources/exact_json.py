"""Strict JSON parsing that preserves the source text, for input that Spark's parser cannot handle reliably.

Spark's parser reformats numbers and containers read into string fields, fails on very long numbers and deep
nesting, needs the whole file as one value, and does not report why parsing failed. This module runs on executors.
"""

from __future__ import annotations

import codecs
import io
import json
import re
from collections.abc import Iterator
from typing import Any, BinaryIO, NamedTuple

from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
MISFIT = "misfit"
UNREADABLE = "unreadable"
UNKNOWN = "unknown"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"
OUT_OF_RANGE = "out_of_range"

READ_BYTES = 2**20
# Each document becomes one row, and this is roughly Spark's row size limit. File size is unlimited.
MAX_DOCUMENT_CHARS = 2**29

_WHITE_SPACE = re.compile(r"[ \t\r\n]*")
# A token that ends or fails to parse within this many characters of the end of the buffer may just be truncated.
_LONGEST_STUB = 16

Path = tuple[str | int, ...]


class JsonNumber(str):
    """A JSON number stored as its original text."""


class JsonReadError(Exception):
    """Raised when JSON input cannot be read. Its arguments are ``(verdict, reason)``."""


class SchemaViolation(NamedTuple):
    """A value that is not declared in the schema or is invalid for its declared type."""

    path: Path
    problem: str
    value: Any

    @property
    def field_path(self) -> str | None:
        """Like ``applicants[2].age``, counting from 1."""
        return (
            "".join(
                f"[{segment + 1}]" if isinstance(segment, int) else f".{segment}"
                for segment in self.path
            )[1:]
            or None
        )

    def describe(self, doc_no: int) -> str:
        detail = (
            "a number out of range"
            if self.problem == OUT_OF_RANGE
            else f"of the type {type_name(self.value)}"
        )
        return f"{self.field_path or 'the whole'} of document {doc_no} is {detail}"


def type_name(value: Any) -> str:
    return {
        dict: "object",
        list: "array",
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
    }.get(type(value), "null")


def replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which cannot be encoded as UTF-8, with question marks to match Spark."""
    return text.encode(errors="replace").decode()


def read_documents(stream: BinaryIO) -> Iterator[tuple[str, Any]]:
    """Yield the raw JSON and parsed value of each element of a top-level array, or of a single non-array value.

    Raises ``JsonReadError`` at the first parse error.
    """
    reader = _BufferedJsonReader(stream)
    if not reader.peek():
        raise JsonReadError(EMPTY, "there is nothing but white space")
    if not reader.takes("["):
        yield reader.value()
    elif not reader.takes("]"):
        yield reader.value()
        while reader.takes(","):
            yield reader.value()
        if not reader.takes("]"):
            raise reader.malformed("Expecting ',' or ']'")
    if reader.peek():
        raise reader.malformed("Extra data")


def validate_file(
    stream: BinaryIO, schema: StructType
) -> tuple[str, str | None, int | None]:
    """Validate a file and return its verdict, rejection reason (if invalid) and document count (if valid)."""
    reason, doc_no = None, 0
    try:
        for doc_no, (_, value) in enumerate(read_documents(stream), 1):
            reason = reason or next(
                (
                    violation.describe(doc_no)
                    for violation in find_schema_errors(value, schema)
                ),
                None,
            )
    except JsonReadError as error:
        return *error.args, None
    return (MISFIT, reason, None) if reason else (OK, None, doc_no)


def try_parse_object(text: bytes) -> dict | None:
    """Parse ``text`` as a single JSON object, returning None for any other input."""
    try:
        values = [value for _, value in read_documents(io.BytesIO(text))]
    except JsonReadError:
        return None
    return values[0] if text.lstrip().startswith(b"{") else None


def find_schema_errors(document: Any, schema: StructType) -> Iterator[SchemaViolation]:
    """Return the schema violations that make a document invalid. Undeclared fields are allowed."""
    if not isinstance(document, dict):
        return iter([SchemaViolation((), NOT_OBJECT, document)])
    return (
        violation
        for violation in find_schema_violations(document, schema)
        if violation.problem != UNKNOWN
    )


def find_schema_violations(
    value: Any, kind: DataType, path: Path = ()
) -> Iterator[SchemaViolation]:
    """Recursively yield schema violations, without descending into string fields or values already reported."""
    if value is None or isinstance(kind, StringType):
        return
    if isinstance(kind, StructType) and isinstance(value, dict):
        for name, child in value.items():
            if name in kind.names:
                yield from find_schema_violations(
                    child, kind[name].dataType, (*path, name)
                )
            else:
                yield SchemaViolation((*path, name), UNKNOWN, child)
    elif isinstance(kind, ArrayType) and isinstance(value, list):
        for index, child in enumerate(value):
            yield from find_schema_violations(child, kind.elementType, (*path, index))
    elif isinstance(kind, StructType | ArrayType) or not (
        isinstance(value, JsonNumber) and value.lstrip("-").isdigit()
    ):
        yield SchemaViolation(path, WRONG_TYPE, value)
    else:
        limit = 2**31 if isinstance(kind, IntegerType) else 2**63
        if len(value) > len(str(-limit)) or not -limit <= int(value) < limit:
            yield SchemaViolation(path, OUT_OF_RANGE, value)


def parse_as_type(raw_json: str, kind: DataType) -> Any:
    """Parse JSON that is known to match the type ``kind``. Non-string values in string fields keep their raw text."""
    if raw_json == "null":
        return None
    if isinstance(kind, StringType):
        return (
            replace_lone_surrogates(json.loads(raw_json))
            if raw_json.startswith('"')
            else raw_json
        )
    if not isinstance(kind, StructType | ArrayType):
        return int(raw_json)
    reader = _BufferedJsonReader(io.BytesIO(raw_json[1:-1].encode()))
    items = []
    while reader.peek():
        items.append(reader.value())
        reader.takes(",:")
    if isinstance(kind, ArrayType):
        return [parse_as_type(text, kind.elementType) for text, _ in items]
    fields = {name: text for (_, name), (text, _) in zip(items[::2], items[1::2])}
    return {
        field.name: parse_as_type(fields.get(field.name, "null"), field.dataType)
        for field in kind
    }


class _BufferedJsonReader:
    """Incremental JSON reader for a UTF-8 stream. The buffer grows until it holds the current value."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._text = ""
        self._place = 0
        self._n_passed = 0
        self._utf8 = codecs.getincrementaldecoder("utf-8")("surrogateescape")
        # int() rejects NaN and Infinity, which are not standard JSON.
        self._json = json.JSONDecoder(
            parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or '' at the end of the stream."""
        while True:
            self._place = _WHITE_SPACE.match(self._text, self._place).end()
            if self._place < len(self._text) or not self._read_more():
                return self._text[self._place : self._place + 1]

    def takes(self, delimiters: str) -> bool:
        matched = self.peek() in tuple(delimiters)
        self._place += matched
        return matched

    def value(self) -> tuple[str, Any]:
        self.peek()
        while True:
            try:
                value, end = self._json.raw_decode(self._text, self._place)
                if end < len(self._text) - _LONGEST_STUB or not self._read_more():
                    raw_json, self._place = (
                        self._text[self._place : end].encode().decode(),
                        end,
                    )
                    return raw_json, value
            except json.JSONDecodeError as error:
                may_be_truncated = error.pos >= len(
                    self._text
                ) - _LONGEST_STUB or error.msg.startswith("Unterminated")
                if not (may_be_truncated and self._read_more()):
                    self._place = error.pos
                    raise self.malformed(error.msg.removesuffix(" at")) from None
            except ValueError:
                raise self.malformed(
                    "Invalid UTF-8, NaN or Infinity in the value"
                ) from None
            except RecursionError:
                raise JsonReadError(
                    UNREADABLE, "a value is nested thousands of levels deep"
                ) from None

    def malformed(self, message: str) -> JsonReadError:
        return JsonReadError(
            MALFORMED, f"{message} at character {self._n_passed + self._place + 1}"
        )

    def _read_more(self) -> bool:
        pending_chars = len(self._text) - self._place
        if pending_chars > MAX_DOCUMENT_CHARS:
            raise JsonReadError(
                UNREADABLE,
                f"a single document has over {MAX_DOCUMENT_CHARS} characters",
            )
        data = self._stream.read(max(READ_BYTES, pending_chars))
        decoded = self._utf8.decode(data, final=not data)
        if data or decoded:
            self._text, self._n_passed, self._place = (
                self._text[self._place :] + decoded,
                self._n_passed + self._place,
                0,
            )
        return bool(data or decoded)
