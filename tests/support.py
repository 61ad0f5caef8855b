"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starboard.model import SCHEMAS, STAGING_TABLE, STAR_TABLES

INPUT_TABLES = (
    "bucket_files",
    "posting_lines",
    "postings",
    STAGING_TABLE,
    *(table.name for table in STAR_TABLES),
)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write one Parquet file per input table. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        schema = to_arrow_schema(SCHEMAS[name])
        if name.startswith("dim_"):
            schema = schema.remove(schema.get_field_index("load_id"))
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_df(spark: SparkSession, rows: Iterable, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_posting(
    job_id: str = "j1", applicants: Sequence[str] = ("Ada",), **fields
) -> dict:
    """Build a complete synthetic job posting with one applicant per first name."""
    advert = {
        "activeDays": 30,
        "applyUrl": f"https://jobs.example/{job_id}",
        "id": f"advert-{job_id}",
        "publicationDateTime": 1_500_000_000,
        "status": "Active",
    }
    applicant_records = [
        {
            "age": 30,
            "applicationDate": 1_500_086_400,
            "firstName": name,
            "lastName": "Lane",
        }
        for name in applicants
    ]
    job_fields = {
        "id": job_id,
        "title": "Baker",
        "company": "Acme",
        "sector": "Food",
        "city": "Lyon",
    }
    return {**job_fields, "adverts": advert, "applicants": applicant_records, **fields}


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def files_read(df: DataFrame) -> set[str]:
    """Return the input files that contributed rows to the DataFrame."""
    return {file for (file,) in collect_rows(df.select(F.input_file_name()))}


def largest_partition_share(df: DataFrame) -> float:
    sizes = Counter(
        collect_rows(
            df.select(F.spark_partition_id(), *df.columns).toArrow().select([0])
        )
    )
    return max(sizes.values()) / sizes.total()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values only."""
    actual, expected = Counter(actual), Counter(expected)
    extra, missing = (
        sorted(diff.elements(), key=_non_float_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    is_close = len(extra) == len(missing) and all(map(_is_close, extra, missing))
    assert (
        is_close
    ), f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(row: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )
