"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starboard.model import TEXT_LIMITS


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def quote_columns(columns: Iterable[str]) -> str:
    """Quote and comma-separate column names for a SQL expression, which takes one JVM call regardless of length."""
    return ", ".join(f"`{column}`" for column in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all columns are non-null."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def alias_expressions(columns: Sequence[str], aliases: Sequence[str]) -> list[str]:
    """Build ``column AS alias`` expressions for ``selectExpr``."""
    return [
        f"`{column}` AS `{alias}`"
        for column, alias in zip(columns, aliases, strict=True)
    ]


def exceeds_max_length(column: str) -> Column:
    """Check whether a staging text column exceeds its maximum length in bytes. Returns false for null."""
    return F.expr(
        f"{column} IS NOT NULL AND octet_length({column}) > {TEXT_LIMITS[column]}"
    )
