"""Size checks that determine whether a DataFrame can safely be broadcast or hashed in memory."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from starboard.session import with_default_conf

# File sizes up to this limit are trusted without measuring. Larger files of repetitive values can decode to gigabytes.
TRUSTED_BYTES = 2**20
# How many times larger a table may be in memory than on disk and still count as small.
USUAL_EXPANSION = 8
# Size limit for a table that is rebroadcast in every batch of a job, since each broadcast goes through the driver.
REPEATED_BROADCAST_BYTES = 2**17

_IS_REPEATED = "spark.starboard.repeatedLookups"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``. It is based on input file sizes and overestimates after a join."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def measure_decoded_bytes(rows: DataFrame) -> int:
    """Run a Spark job to measure the decoded size of the data."""
    size_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name in _variable_length_columns(rows)
    ]
    row_size = " + ".join([f"{8 * len(rows.columns)}L", *size_exprs])
    return rows.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]


def looks_small(rows: DataFrame) -> bool:
    """Return whether Spark's planner, which uses compressed file sizes, would broadcast the DataFrame."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def is_small(rows: DataFrame, pieces: int = 1) -> bool:
    """Whether the rows, cut into ``pieces``, are within ``spark.sql.autoBroadcastJoinThreshold``.

    What seems so by its compressed files is measured, which is cheap as those are small. What would only be so in
    pieces is too large for that, and passes only if it has no text or list that could unpack to any size.
    """
    threshold = _get_broadcast_threshold(rows)
    estimate = estimate_size_bytes(rows)
    if estimate <= min(threshold, TRUSTED_BYTES):
        return True
    if pieces > 1:
        return estimate <= threshold * pieces and not _variable_length_columns(rows)
    return (
        estimate <= threshold
        and measure_decoded_bytes(rows) <= USUAL_EXPANSION * threshold
    )


def should_broadcast(table: DataFrame) -> bool:
    """Return whether the table passes ``is_small`` and, inside ``repeated_lookups``, the per-batch broadcast limit."""
    is_repeated = in_repeated_lookups(table.sparkSession)
    return not (
        is_repeated and estimate_size_bytes(table) > REPEATED_BROADCAST_BYTES
    ) and is_small(table)


def repeated_lookups(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that configures the session for joining many batches to the same growing tables."""
    return with_default_conf(
        spark,
        {_IS_REPEATED: "true", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"},
    )


def in_repeated_lookups(spark: SparkSession) -> bool:
    """Return whether the session is inside a ``repeated_lookups`` block."""
    return spark.conf.get(_IS_REPEATED, "false") == "true"


def get_broadcast_budget(rows: DataFrame) -> int:
    """Return the in-memory byte limit for a table broadcast to ``rows``. Negative if broadcasting is disabled."""
    return USUAL_EXPANSION * _get_broadcast_threshold(rows)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _variable_length_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if re.search("string|binary|array|map", dtype)
    ]
