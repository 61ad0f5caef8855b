"""Strict parsing of a string as exactly one standard JSON value with a given schema.

``from_json`` alone is too permissive to validate input files: it stops after the first value and ignores
trailing content, so the second of two concatenated exports would be silently dropped. The input is therefore
wrapped in an envelope and followed by a sentinel. The sentinel appears in the expected position only if the
input is exactly one value, and it is random so that the input cannot spoof it.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from starboard.functions.columns import let
from starboard.model import TEXT, make_struct

JSON_WHITESPACE = " \t\r\n"

_ENVELOPE = "_envelope_"
_VALUE = "_value_"
_SEAL = secrets.token_hex(12)
_ERROR = "_error_"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first character that is not JSON whitespace, or '' for a blank string."""
    return F.substring(F.ltrim(text, F.lit(JSON_WHITESPACE)), 1, 1)


def parse_json_strict(text: Column, schema: DataType) -> Column:
    """Parse JSON, returning null if it is malformed, has a schema mismatch at any depth, or is ``null``."""
    return let(
        _opened(text, schema),
        lambda parsed: F.when(_is_valid_parse(parsed), parsed[_ENVELOPE][_VALUE]),
    )


def may_change_on_parse(text: Column, schema: DataType) -> Column:
    """Check whether parsing might alter a value, such as ``1.10`` becoming ``1.1`` in a string field.

    Strings, booleans and integers other than ``-0`` are preserved. Unicode escapes that could mask a field name
    are also flagged.
    """
    field_pattern = "|".join(map(re.escape, dict.fromkeys(_string_fields(schema))))
    return text.rlike(
        rf'"(?:{field_pattern})"\s*+:\s*+(?:[\[{{]|-0|-?\d++[.eE])'
    ) | text.rlike(r"\\u00[4-7]")


def may_exceed_limits(text: Column) -> Column:
    """Check whether JSON might exceed Spark's parser limits on field name length, number length or nesting depth."""
    n_brackets = F.regexp_count(text, F.lit(r"[\[{]"))
    return (
        (F.octet_length(text) > 50_000)
        | (n_brackets > 500)
        | text.rlike(r"(?<!\d)\d{300}")
    )


def parse_json_variant(text: Column) -> Column:
    """Parse JSON as a variant, returning null if it is malformed or an object has duplicate keys."""

    def unwrap_value(pair: Column) -> Column:
        has_sentinel = F.try_variant_get(pair, "$[1]", "string") == _SEAL
        return F.when(has_sentinel, F.variant_get(pair, "$[0]", "variant"))

    return let(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SEAL}"]'))),
        unwrap_value,
    )


def _string_fields(schema: DataType) -> Iterator[str]:
    if isinstance(schema, ArrayType):
        yield from _string_fields(schema.elementType)
    for field in schema if isinstance(schema, StructType) else ():
        yield from (
            [field.name] if field.dataType == TEXT else _string_fields(field.dataType)
        )


def _opened(text: Column, schema: DataType) -> Column:
    wrapped = F.concat(
        F.lit(f'{{"{_ENVELOPE}":{{"{_VALUE}":'), text, F.lit(f',"{_SEAL}":null}}}}')
    )
    return F.from_json(
        wrapped,
        make_struct(**{_ENVELOPE: MapType(TEXT, schema), _ERROR: TEXT}),
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_parse(parsed: Column) -> Column:
    keys = F.map_keys(parsed[_ENVELOPE])
    return parsed[_ERROR].isNull() & keys.eqNullSafe(
        F.array(F.lit(_VALUE), F.lit(_SEAL))
    )
