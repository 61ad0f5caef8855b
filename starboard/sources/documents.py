"""Parse JSON files and JSON Lines against the declared document schema.

Spark's parser handles most input. Only JSON that it rejects or might alter is reparsed in Python, which determines
the final result and reports the reason for any failure.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from starboard.functions.strict_json import (
    may_change_on_parse,
    first_non_whitespace_char,
    parse_json_strict,
)
from starboard.model import DOCUMENT, TEXT, make_struct
from starboard.sources import delivery_tasks
from starboard.sources.exact_json import OK
from starboard.sources.file_tasks import slice_by_size
from starboard.sources.files import (
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    resolve_folder,
    map_files,
)

PART_BYTES = 16 * 2**20

_STREAMED = (
    "struct<verdict: string, reason: string, n_documents: bigint, n_earlier: bigint>"
)
_EXACT_READING = make_struct(verdict=TEXT, reason=TEXT, documents=ArrayType(DOCUMENT))


def read_deliveries(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files, of any size, from a folder and apply ``validate_files``.

    A valid file larger than ``PART_BYTES`` is split across rows, each with a chunk of its ``documents`` and the
    chunk's document offset in ``n_earlier``. An invalid file of that size has no ``content``.
    """
    task = partial(
        delivery_tasks.read_parts,
        resolve_folder(listing_df.sparkSession, folder),
        DOCUMENT,
        PART_BYTES,
    )
    parts_df = map_files(
        listing_df.select(*LISTING_COLUMNS),
        task,
        f"{LISTING_SCHEMA}, content binary, streamed {_STREAMED}",
    )
    return validate_files(parts_df)


def validate_listed_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Return one validation result per listed file, without its documents. See ``get_file_results``."""
    return (
        read_deliveries(listing_df, folder)
        .filter("n_earlier = 0")
        .drop("n_earlier", "documents")
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``content`` and accept or reject the file as a whole.

    The ``verdict`` is ``empty``, ``malformed`` (invalid JSON), ``misfit`` (not an object or array of objects
    matching the schema), ``unreadable`` (a document exceeds size or nesting limits) or ``ok``. Valid files get
    ``documents`` and ``n_documents``; only invalid files keep their ``content`` and get a ``reason``.
    """
    text = F.col("content").cast("string")
    parsed = (
        F.when(~F.is_valid_utf8(text) | may_change_on_parse(text, DOCUMENT), None)
        .when(F.col("_opening") == "[", parse_json_strict(text, ArrayType(DOCUMENT)))
        .when(F.col("_opening") == "{", F.array(parse_json_strict(text, DOCUMENT)))
    )
    parsed_df = _with_column_evaluated_once(
        files_df.withColumn("_opening", first_non_whitespace_char(text)),
        "_parsed",
        parsed,
    )
    fallback_content = F.expr(
        "if(forall(_parsed, document -> document IS NOT NULL), NULL, content)"
    )
    streamed_expr = (
        "streamed" if "streamed" in files_df.columns else f"cast(NULL AS {_STREAMED})"
    )
    return _with_column_evaluated_once(
        parsed_df, "_exact", _parse_exact_column(fallback_content)
    ).selectExpr(
        *LISTING_COLUMNS,
        f"coalesce({streamed_expr}.verdict, _exact.verdict, '{OK}') AS verdict",
        f"coalesce({streamed_expr}.reason, _exact.reason) AS reason",
        "if(_exact IS NULL, _parsed, _exact.documents) AS documents",
        f"coalesce({streamed_expr}.n_documents, array_size(documents)) AS n_documents",
        f"coalesce({streamed_expr}.n_earlier, 0) AS n_earlier",
        "if(_exact.reason IS NULL, NULL, content) AS content",
    )


def explode_documents(validated_df: DataFrame) -> DataFrame:
    """Return one row per document, numbered by ``doc_no``. A file with no documents gets one row with ``doc_no`` 0.

    This avoids holding a large file in a single row. Use ``get_valid_documents`` and ``get_file_results`` to
    separate the documents from the per-file results.
    """
    file_columns = [
        column
        for column in validated_df.columns
        if column not in ("documents", "n_earlier")
    ]
    exploded_df = validated_df.selectExpr(
        *file_columns, "n_earlier", "posexplode_outer(documents) AS (_index, _document)"
    )
    return exploded_df.selectExpr(
        *file_columns, "coalesce(n_earlier + _index + 1, 0) AS doc_no", "_document.*"
    )


def get_valid_documents(exploded_df: DataFrame) -> DataFrame:
    """Return the documents from valid files. Each file is one load, so ``load_id`` is the file name."""
    return exploded_df.filter(F.col("doc_no") > 0).select(
        F.col("file_name").alias("load_id"), *DOCUMENT.names
    )


def get_file_results(exploded_df: DataFrame) -> DataFrame:
    """Return one row per file with its listing columns and ``verdict``.

    Valid files have ``n_documents``; invalid files have ``reason`` and ``content``.
    """
    return exploded_df.filter(F.col("doc_no") <= 1).drop("doc_no", *DOCUMENT.names)


def parse_lines(lines_df: DataFrame, text: str = "line_text") -> DataFrame:
    """Replace a JSON string column with the parsed document columns and ``corrupt_record``.

    Blank lines are dropped. A line that is not a single object matching the schema is never partially parsed:
    its text is kept in ``corrupt_record`` and all document columns are null.
    """
    line = F.col(text)
    can_parse_natively = F.is_valid_utf8(line) & ~may_change_on_parse(line, DOCUMENT)
    parsed_df = _with_column_evaluated_once(
        lines_df.filter(first_non_whitespace_char(line) != ""),
        "_safe",
        F.when(can_parse_natively, parse_json_strict(line, DOCUMENT)),
    )
    exact_result = _parse_exact_column(
        F.when(
            F.isnull("_safe") & (first_non_whitespace_char(line) == "{"),
            line.cast("binary"),
        )
    )
    parsed_df = _with_column_evaluated_once(
        parsed_df, "_document", F.coalesce("_safe", exact_result["documents"][0])
    )
    corrupt_record = F.when(F.isnull("_document"), line).alias("corrupt_record")
    return parsed_df.select(
        *(column for column in lines_df.columns if column != text),
        "_document.*",
        corrupt_record,
    )


def get_corrupt_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the load ID, line number and raw text of each corrupt line."""
    return parsed_df.filter(F.isnotnull("corrupt_record")).select(
        "load_id", "line_no", "corrupt_record"
    )


def _parse_exact_column(content: Column) -> Column:
    """Apply the exact parser as an Arrow UDF. Nulls pass through, so rows that need no reparsing transfer little data."""
    return F.arrow_udf(_parse_exact_batches, _EXACT_READING)(content)


def _parse_exact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse each batch in small slices, since documents use far more memory as Python objects."""
    arrow_type = to_arrow_type(_EXACT_READING)
    for texts in (
        chunk.to_pylist() for batch in batches for chunk in slice_by_size(batch)
    ):
        yield pa.array(
            [
                (
                    None
                    if text is None
                    else delivery_tasks.parse_exact_json(text, DOCUMENT)
                )
                for text in texts
            ],
            arrow_type,
        )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluating it once. Catalyst inlines projections into later filters, but not generators."""
    return df.withColumn(name, F.explode(F.array(expr)))
