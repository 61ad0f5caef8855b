"""Shared setup for queries that write data: isolated copies of their input and a fixed load timestamp."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from starboard.jobs.landing import LoadSettings
from starboard.sources.bucket import Bucket
from starboard.storage.warehouse import Warehouse

# Insert date for simulated loads, fixed so that results are comparable across runs.
LOAD_TIME = datetime(2025, 1, 1)


class SimulatedCrash(Exception):
    """Injected failure used to exercise recovery after a restart."""


def working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir).working_copy()


def restore_bucket(spark: SparkSession, data_dir: str) -> Bucket:
    """Restore the ``bucket_files`` table to files in a bucket."""
    return Bucket.restore(Warehouse(spark, data_dir).read("bucket_files"))


def set_up_file_load(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, LoadSettings]:
    bucket = restore_bucket(spark, data_dir)
    return working_copy(spark, data_dir), LoadSettings(bucket.landing, bucket.history)


def crash_before(step_name: str) -> Callable[[str], None]:
    """Return a ``before_step`` hook that raises ``SimulatedCrash`` when the job reaches ``step_name``."""

    def hook(step: str) -> None:
        if step == step_name:
            raise SimulatedCrash(f"stopped before {step}")

    return hook
