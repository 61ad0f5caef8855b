"""Helpers for creating and configuring a Spark session and running actions concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides skew unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One load generates more classes than the default codegen cache holds, so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("starboard").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply ``defaults`` like ``configured``, without overriding values already set on the session."""
    return configured(
        spark, {name: spark.conf.get(name, value) for name, value in defaults.items()}
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> tuple[Result, ...]:
    """Run independent Spark actions concurrently so that small jobs can use idle executors.

    All actions finish before the first failure is raised, so no writes are left running in
    the background.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)


def map_concurrently(
    spark: SparkSession, items: Sequence[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to each item concurrently and return ``{item: action(item)}``."""
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
