"""Stateful aggregations over a stream of postings.

Files arrive weeks late and contain event times that are years off, so a watermark would drop valid data. No
watermark is set, and state is never evicted. Every job is a streaming aggregation: rows are partially
aggregated before the shuffle, and the state per key has a fixed size however often the key occurs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.dates import (
    date_key,
    date_from_key,
    is_in_calendar_range,
    timestamp_from_epoch,
)
from starboard.model import DELIVERY_ORDER
from starboard.operators.flatten import flatten_advert_deliveries
from starboard.operators.grouping import last_per_group
from starboard.storage.table import Batch
from starboard.storage.warehouse import Warehouse
from starboard.streaming.runner import append_stateful, process_available_batches


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table with one current row per key, maintained by a streaming aggregation.

    Each batch appends only the changed rows, and reads return the latest row per key. Compaction removes
    superseded rows once the table has more than ``max_segments`` segments.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str]
    max_segments: int = 16

    def follow(self, aggregated: DataFrame) -> DataFrame:
        """Upsert all available updates from the stream and return the table's current rows."""
        self.warehouse.table(self.name).declare(
            _with_change_number(aggregated, 0).schema
        )
        process_available_batches(
            aggregated, self.warehouse, self.name, self._upsert, output_mode="update"
        )
        return self.read()

    def read(self) -> DataFrame:
        df = self.warehouse.read(self.name)
        value_columns = [
            column for column in df.columns if column not in (*self.key, "_change")
        ]
        return last_per_group(df, self.key, ["_change"], value_columns)

    def _upsert(self, updates: DataFrame, batch: Batch) -> None:
        table = self.warehouse.table(self.name)
        change_number = table.version.number
        append_stateful(table, _with_change_number(updates, change_number), batch)
        if len(table.version.segments) > self.max_segments:
            table.replace(_with_change_number(self.read(), change_number))


def count_daily_applications(
    postings: DataFrame, warehouse: Warehouse, late_after_days: int = 30
) -> DataFrame:
    """Update ``daily_applications`` with total and late event counts per sector and application date."""
    applied_epoch = F.col("applied")
    is_late = F.col("landed_at") > timestamp_from_epoch(
        applied_epoch
    ) + F.make_dt_interval(F.lit(late_after_days))
    counts = (
        postings.select(
            "sector",
            "landed_at",
            F.explode("applicants.applicationDate").alias("applied"),
        )
        .filter(is_in_calendar_range(applied_epoch))
        .groupBy("sector", date_from_key(date_key(applied_epoch)).alias("fulldate"))
        .agg(F.count("*").alias("n_events"), F.count_if(is_late).alias("n_late"))
    )
    return LiveTable(warehouse, "daily_applications", ["sector", "fulldate"]).follow(
        counts
    )


def track_advert_states(postings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update ``advert_states`` with each advert's latest delivery, even if deliveries arrive out of order."""
    states = (
        flatten_advert_deliveries(postings)
        .groupBy("advert_id")
        .agg(
            F.max(F.struct(*DELIVERY_ORDER, "status", "n_applicants")).alias("latest"),
            F.max("n_applicants").alias("max_applicants"),
            F.count("*").alias("n_documents"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .selectExpr(
            "advert_id",
            "latest.status",
            "latest.n_applicants",
            "max_applicants",
            "n_documents",
            "first_landed_at",
            "latest.landed_at AS last_landed_at",
        )
    )
    return LiveTable(warehouse, "advert_states", ["advert_id"]).follow(states)


def pass_new_applications(postings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the first occurrence of each application to ``distinct_applications`` and return that table.

    ``dropDuplicates`` would shuffle every duplicate of an application to one task. This aggregation combines
    them before the shuffle and tracks each application's first and last batch: it is new if the two are equal.
    In a stream, ``current_timestamp`` is the batch timestamp, which Spark restores when it replays a batch.
    """
    applications = (
        postings.select("id", F.explode("applicants").alias("applicant"))
        .filter("applicant IS NOT NULL")
        .selectExpr(
            "id AS job_id",
            "applicant.firstName AS first_name",
            "applicant.lastName AS last_name",
            "applicant.applicationDate AS application_epoch",
            "applicant.age",
        )
    )
    new_applications = (
        applications.withColumn("batch_time", F.current_timestamp())
        .groupBy(*applications.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    table_name = "distinct_applications"
    warehouse.table(table_name).declare(new_applications.schema)
    process_available_batches(
        new_applications,
        warehouse,
        table_name,
        lambda batch_df, batch: append_stateful(
            warehouse.table(table_name), batch_df, batch
        ),
        output_mode="update",
    )
    return warehouse.read(table_name)


def _with_change_number(df: DataFrame, change_number: int) -> DataFrame:
    return df.withColumn("_change", F.lit(change_number).cast("long"))
