"""A catalog of named tables stored under one root folder."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starboard.model import (
    DIMENSIONS,
    FACTS,
    SCHEMAS,
    STAR_TABLES,
    Dimension,
    Fact,
    StarTable,
)
from starboard.storage import scratch
from starboard.storage.paths import StorePath
from starboard.storage.table import Table, TableVersion

_SURROGATE_KEYS = {table.name: table.key for table in STAR_TABLES}


class Warehouse:
    """The collection of tables stored under ``root``.

    A table that has not been written yet is initialized from ``<root>/<name>.parquet`` if that exists, so a plain
    Parquet export of another database can be used as is. If ``base`` is given, the table is initialized from
    that warehouse instead. Pre-existing files and the base warehouse are never modified.
    """

    def __init__(self, spark: SparkSession, root: str, base: Warehouse | None = None):
        root_path = StorePath(spark, root)
        if not root_path.exists():
            raise FileNotFoundError(f"there is no warehouse at {root_path}")
        self.spark = spark
        self.root = str(root_path)
        self.base = base

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, base: Warehouse | None = None
    ) -> Warehouse:
        """Open the warehouse at ``root``, creating its folder if needed."""
        StorePath(spark, root).make_folder()
        return cls(spark, root, base)

    @classmethod
    def temporary(cls, spark: SparkSession, base: Warehouse | None = None) -> Warehouse:
        """Create a warehouse in scratch space that is deleted when the application exits."""
        return cls.create(spark, scratch.new_scratch_path(spark, "warehouse"), base)

    def working_copy(self) -> Warehouse:
        """Create a private, writable shallow clone that shares the existing data files instead of copying them."""
        return Warehouse.temporary(self.spark, base=self)

    def table(self, table: str | StarTable) -> Table:
        name = table if isinstance(table, str) else table.name
        return Table(
            self.spark,
            f"{self.root}/{name}",
            lambda: self._initial(name),
            _SURROGATE_KEYS.get(name),
        )

    def read(self, table: str | StarTable) -> DataFrame:
        return self.table(table).read()

    def members(
        self, dimensions: Iterable[Dimension] = DIMENSIONS
    ) -> dict[Dimension, DataFrame]:
        return {dimension: self.read(dimension) for dimension in dimensions}

    def facts(self) -> dict[Fact, DataFrame]:
        return {fact: self.read(fact) for fact in FACTS}

    def table_names(self) -> list[str]:
        """Return the sorted names of all declared tables and any others that have been written."""
        children = StorePath(self.spark, self.root).child_names()
        written_tables = [
            name
            for name in children
            if StorePath(self.spark, f"{self.root}/{name}/_versions").exists()
        ]
        return sorted(
            {*(self.base.table_names() if self.base else SCHEMAS), *written_tables}
        )

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view of the same name, for use in ``spark.sql``."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)

    def _initial(self, name: str) -> TableVersion:
        if self.base:
            return replace(self.base.table(name).version, number=0, last_batches={})
        if name not in SCHEMAS:
            return TableVersion()
        export_path = f"{self.root}/{name}.parquet"
        return TableVersion(
            SCHEMAS[name].jsonValue(),
            [export_path] if StorePath(self.spark, export_path).exists() else [],
        )
