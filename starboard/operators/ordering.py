"""``lag``, ``lead`` and ``row_number`` over groups of any size, or over a whole table.

A standard window sorts each group in a single task. This module instead sorts globally by the group and order columns,
so range partitioning splits large groups evenly across tasks, and assigns each row a global position. Then:

* ``lag`` and ``lead`` use a window over a small slice of positions that overlaps the adjacent slice by one row.
* ``row_number`` is computed from the row's offset from the first position in its group.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.operators.lookup import lookup
from starboard.storage.scratch import materialize

ROWS_PER_SLICE = 256

# ``monotonically_increasing_id`` stores the per-partition row index in this many low bits, and the partition ID above.
ROW_INDEX_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number, sorted ascending by ``order_by``, which must be unique per row.

    The sorted rows are materialized so that partition boundaries cannot change between counting and reading. Only
    one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, ROW_INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    return sorted_df.withColumn(
        name, partition_offset + F.col(name) % 2**ROW_INDEX_BITS
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant replacement for ``Window.partitionBy(*group).orderBy(*order_by)``, ascending with nulls first.

    Each method adds a column and returns a new window; read the result from ``rows``::

        SlicedWindow.over(df, ["job"], ["time"]).lag("title", "earlier").row_number("n").rows
    """

    group: tuple[str, ...]
    ordered: DataFrame
    extended: DataFrame

    @classmethod
    def over(
        cls, df: DataFrame, group: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Sort ``df`` and create a window over it. ``order_by`` must be unique within each group."""
        ordered = with_global_row_number(df, [*group, *order_by], "_position")
        return cls(tuple(group), ordered, ordered)

    @property
    def rows(self) -> DataFrame:
        return self.extended.drop("_position")

    def lag(self, column: str, name: str) -> SlicedWindow:
        """Add the previous row's value of ``column``, or null for the first row of a group."""
        return self._neighbour(column, name, back=1)

    def lead(self, column: str, name: str) -> SlicedWindow:
        """Add the next row's value of ``column``, or null for the last row of a group."""
        return self._neighbour(column, name, back=-1)

    def row_number(self, name: str) -> SlicedWindow:
        """Add the 1-based row number within each group, as a bigint."""
        if not self.group:
            return replace(
                self, extended=self.extended.withColumn(name, F.col("_position"))
            )
        positions = self.ordered.select(
            self._group_value().alias("_group"), "_position"
        )
        group_starts = positions.groupBy("_group").agg(
            F.min("_position").alias("_first")
        )
        df = lookup(
            self.extended.withColumn("_group", self._group_value()),
            group_starts,
            ["_group"],
            probe=positions,
        )
        return replace(
            self,
            extended=df.withColumn(name, F.expr("_position - _first + 1")).drop(
                "_group", "_first"
            ),
        )

    def _neighbour(self, column: str, name: str, back: int) -> SlicedWindow:
        own_slice = f"_position div {ROWS_PER_SLICE}"
        neighbour_slice = f"(_position + {back}) div {ROWS_PER_SLICE}"
        slice_window = Window.partitionBy("_slice").orderBy("_position")
        is_same_group = (
            F.lag(self._group_value(), back).over(slice_window) == self._group_value()
        )
        df = (
            self.extended.selectExpr(
                "*", f"explode(sequence({own_slice}, {neighbour_slice})) AS _slice"
            )
            .withColumn(
                name, F.when(is_same_group, F.lag(column, back).over(slice_window))
            )
            .filter(f"_slice = {own_slice}")
        )
        return replace(self, extended=df.drop("_slice"))

    def _group_value(self) -> Column:
        """Wrap the group columns in a struct so that comparisons are null-safe."""
        return F.struct(*self.group)
