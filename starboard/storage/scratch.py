"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They outlive any executor. Each application makes a folder of its own there, removed when it ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starboard.session import is_single_process, with_default_conf
from starboard.storage.paths import UNPUBLISHED_WRITE_OPTIONS, StorePath

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Paths written by ``materialize`` during the innermost active ``self_cleaning`` step.
_step_scratch_paths: ContextVar[list[str]] = ContextVar("step_copies")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch folder."""
    return f"{_get_app_scratch_dir(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, so they are computed only once.

    This truncates the lineage like ``checkpoint()``, but also gives the optimizer accurate size statistics
    and enables column pruning downstream. ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    rows.write.options(**UNPUBLISHED_WRITE_OPTIONS).parquet(
        scratch_path, compression=compression
    )
    _step_scratch_paths.get([]).append(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def materialize_with_metric(
    rows: DataFrame, metric_expr: Column
) -> tuple[DataFrame, Any]:
    """Return the materialized DataFrame and an aggregate metric, observed during the write to avoid an extra job."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric_expr.alias("value")))
    return materialized_df, observation.get["value"]


def self_cleaning(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result, then delete its intermediate scratch and shuffle files."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        spark, scratch_paths = rows.sparkSession, []
        with with_default_conf(spark, _SHUFFLE_CLEANUP_CONF):
            token = _step_scratch_paths.set(scratch_paths)
            try:
                result_df = step(rows, *args, **kwargs)
            finally:
                _step_scratch_paths.reset(token)
            result_df = materialize(result_df)
        for path in scratch_paths:
            StorePath(spark, path).remove()
        return result_df

    return wrapper


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starboard-"))
    return sc.getCheckpointDir()


@cache
def _get_app_scratch_dir(spark: SparkSession, shared_folder: str) -> str:
    scratch_dir = StorePath(spark, f"{shared_folder}/starboard-{uuid4().hex}")
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)
