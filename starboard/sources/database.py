"""Read and write tables in an external SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import Any
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.session import is_single_process
from starboard.storage import scratch
from starboard.storage.paths import StorePath

SETTINGS_PREFIX = "spark.starboard.jdbc."
WRITE_ATTEMPTS = 3

# Wider than any declared text column, so oversized values are rejected by the target, not truncated by the cast.
_DEFAULT_TEXT_TYPE = "VARCHAR(32000)"


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. ``options`` such as ``user`` and ``password`` are passed to Spark's JDBC source.

    ``connections`` limits concurrent executor connections so that a large cluster does not overload the database.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession, default_name: str) -> DatabaseTable:
        """The table named by the ``spark.starboard.jdbc.*`` settings: ``url``, ``table``, ``connections``, ...

        Without a ``url``, a single-process session gets an embedded database in scratch space. No other
        process can see that one, so on a cluster the setting is required.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None) or _create_embedded_database(spark)
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options.pop("table", default_name), options, connections)

    def create_schema(self, spark: SparkSession, schema: str) -> None:
        """Create a schema in the table's database if it does not exist."""
        with self._transaction(spark) as statement:
            with closing(
                statement.getConnection().getMetaData().getSchemas()
            ) as result_set:
                existing_schemas = [
                    result_set.getString(1).lower()
                    for _ in iter(result_set.next, False)
                ]
            if schema.lower() not in existing_schemas:
                statement.executeUpdate(f"CREATE SCHEMA {schema}")

    def create(
        self, spark: SparkSession, column_types: Mapping[str, str], primary_key: str
    ) -> None:
        """Create the table with the given SQL types and primary key if it does not exist."""
        if not self._column_types(spark):
            column_defs = ", ".join(
                f'"{name}" {sql_type}{" NOT NULL" * (name == primary_key)}'
                for name, sql_type in column_types.items()
            )
            self._execute(
                spark,
                f'CREATE TABLE {self.name} ({column_defs}, PRIMARY KEY ("{primary_key}"))',
            )

    def overwrite(self, df: DataFrame, index_column: str | None = None) -> DataFrame:
        """Replace all rows in one transaction and return the rows written. A failure leaves the old rows intact.

        An existing table keeps its column types. A new table is indexed on ``index_column``, if given.
        """
        spark = df.sparkSession
        if not self._column_types(spark):
            df.limit(0).write.jdbc(self.url, self.name, properties=dict(self.options))
            if index_column:
                self._execute(
                    spark,
                    f'CREATE INDEX by_{uuid4().hex[:12]} ON {self.name} ("{index_column}")',
                )
        df, row_count = scratch.materialize_with_metric(df, F.count("*"))
        self._insert(df, row_count, f"DELETE FROM {self.name}")
        return df

    def append_missing(self, df: DataFrame, key: str) -> int:
        """Atomically insert rows whose unique integer ``key`` is not in the table, and return their count."""
        missing_df = df.join(self.read_by_key(df, key).select(key), key, "left_anti")
        missing_df, row_count = scratch.materialize_with_metric(
            missing_df, F.count("*")
        )
        if row_count:
            self._insert(missing_df, row_count)
        return row_count

    def count(self, spark: SparkSession) -> int:
        """Return the row count, computed in the database."""
        query = f"(SELECT COUNT(*) AS n_rows FROM {self.name}) counted"
        return int(
            spark.read.jdbc(self.url, query, properties=dict(self.options)).first()[0]
        )

    def read(
        self,
        spark: SparkSession,
        partition_column: str | None = None,
        boundaries: Sequence[int] = (),
    ) -> DataFrame:
        """Read the whole table in parallel, using one connection per range of the integer ``partition_column``."""
        return spark.read.jdbc(
            self.url,
            self.name,
            predicates=_build_partition_predicates(
                partition_column, sorted(set(boundaries))
            ),
            properties=dict(self.options),
        )

    def even_cuts(self, df: DataFrame, partition_column: str) -> list[int]:
        """Return quantile-based partition boundaries for ``read``. A single outlier would skew equal-width ranges."""
        probabilities = [i / self.connections for i in range(1, self.connections)]
        boundaries = (
            df.approxQuantile(partition_column, probabilities, 0.01)
            if probabilities
            else []
        )
        return [int(boundary) for boundary in boundaries if abs(boundary) < 2**63]

    def read_by_key(self, reference_df: DataFrame, key: str) -> DataFrame:
        """Read the table in balanced partitions, estimating the distribution of ``key`` from ``reference_df``."""
        return self.read(
            reference_df.sparkSession, key, self.even_cuts(reference_df, key)
        )

    def _insert(self, df: DataFrame, expected_count: int, *pre_statements: str) -> None:
        """Write to a staging table, then run ``pre_statements`` and copy the rows to the target in one transaction.

        If an executor is lost just after committing, Spark retries its task and writes duplicate rows. The staging
        table is therefore rewritten if its row count does not match ``expected_count``.
        """
        spark = df.sparkSession
        staging_table = replace(self, name=f"{self.name}_{uuid4().hex[:8]}")
        options = {"batchsize": "10000", **self.options}
        try:
            for _ in range(WRITE_ATTEMPTS):
                df.repartition(self.connections).write.jdbc(
                    self.url, staging_table.name, "overwrite", options
                )
                if staging_table.count(spark) == expected_count:
                    break
            else:
                raise RuntimeError(
                    f"{staging_table.name} does not hold the {expected_count} rows that were written to it"
                )
            staging_types = staging_table._column_types(spark)
            target_types = self._column_types(spark)
            target_name_lookup = {name.lower(): name for name in target_types}
            target_columns = [
                target_name_lookup.get(name.lower(), name) for name in staging_types
            ]
            column_list = ", ".join(f'"{target}"' for target in target_columns)
            select_list = ", ".join(
                (
                    f'CAST("{name}" AS {_DEFAULT_TEXT_TYPE})'
                    if sql_type == "CLOB" and target_types.get(target) != sql_type
                    else f'"{name}"'
                )
                for (name, sql_type), target in zip(
                    staging_types.items(), target_columns
                )
            )
            self._execute(
                spark,
                *pre_statements,
                f"INSERT INTO {self.name} ({column_list}) SELECT {select_list} FROM {staging_table.name}",
            )
        finally:
            if staging_table._column_types(spark):
                self._execute(spark, f"DROP TABLE {staging_table.name}")

    def _column_types(self, spark: SparkSession) -> dict[str, str]:
        """Return each column's SQL type, or an empty dict if the table does not exist.

        There is no portable existence check, so a failed query is treated as a missing table.
        """
        with closing(self._connect(spark)) as connection:
            try:
                result_set = connection.createStatement().executeQuery(
                    f"SELECT * FROM {self.name} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return {}
            metadata = result_set.getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(index): metadata.getColumnTypeName(index)
                for index in column_indexes
            }

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        with closing(self._connect(spark)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self, spark: SparkSession) -> Any:
        """Open a connection using Spark's JDBC connection factory."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.name, scala_options
        )
        return (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(jdbc_options)
            .apply(-1)
        )


def _build_partition_predicates(
    column: str | None, boundaries: Sequence[int]
) -> list[str] | None:
    if not boundaries:
        return None
    quoted = f'"{column}"'
    range_predicates = [
        f"{quoted} >= {low} AND {quoted} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"({quoted} IS NULL OR {quoted} < {boundaries[0]})",
        *range_predicates,
        f"{quoted} >= {boundaries[-1]}",
    ]


def _create_embedded_database(spark: SparkSession) -> str:
    """Set up a temporary Derby database and return its JDBC URL.

    Derby ships with Spark, runs in-process and opens no port.
    """
    folder = StorePath(spark, scratch.new_scratch_path(spark, "database"))
    location = urlsplit(folder.uri)
    if not is_single_process(spark) or location.scheme != "file":
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    folder.make_folder()
    path = unquote(location.path)
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/engine.log"
    )
    return f"jdbc:derby:{path}/staging;create=true"
