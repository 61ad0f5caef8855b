"""Skew-tolerant equi-joins from a large DataFrame to a lookup table with few rows per key.

The sizes of the two sides determine the join strategy, but never affect the result:

* A small table is broadcast. Multi-batch jobs use a much lower threshold, see ``repeated_lookups``.
* A large table joined to a small input, as in a daily load, is prefiltered to the input's keys during the scan.
* Otherwise both sides are shuffled, and hot keys detected by sampling are salted: their rows are spread over
  several tasks and the matching table rows are replicated to each. This includes null keys, which share one hash.
* If a table may be missing many keys and a sample confirms it, a Bloom filter lets unmatched rows skip its shuffle.
* If that does not apply to several keys of a parent record, they are looked up once per parent instead of per row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.functions.columns import quote_columns, alias_expressions
from starboard.operators.grouping import union_all
from starboard.operators.screening import KeyBloomFilter
from starboard.operators.sizes import (
    estimate_size_bytes,
    is_small,
    should_broadcast,
    looks_small,
)
from starboard.session import get_shuffle_partitions
from starboard.storage.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_SIGHTINGS = 8
# Skipping the shuffle for unmatched rows costs an extra scan, which pays off only up to this match rate.
MAX_SCREENED_SHARE = 0.5

_KEY_HASH, _PARENT = "_key_hash", "_parent"

# Salt bucket count -> hashes of the hot keys to spread over that many buckets.
FanOut = dict[int, list[int]]


@dataclass(frozen=True)
class Lookup:
    """A join to ``table`` on the columns ``on``, which have the same names and types on both sides.

    ``may_lack_many`` hints that many rows of a left join may be unmatched, so the match rate is worth checking.
    ``is_narrowed`` marks a large table already reduced to the input's keys by ``prefilter_by_keys``. It is not broadcast.
    ``is_parent`` marks a join key that belongs to a parent record, such as a document, and repeats in adjacent rows.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    may_lack_many: bool = False
    is_narrowed: bool = False
    is_parent: bool = False


class _SaltedJoin(NamedTuple):
    """A lookup run as a shuffle join, with its hot keys and the name of its salt column."""

    step: Lookup
    fan_out: FanOut
    salt: str

    @property
    def on(self) -> list[str]:
        return [*self.step.on, self.salt] if self.fan_out else list(self.step.on)


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-tolerant ``df.join(table, on, how)`` for a left, inner, semi or anti join. See ``lookup_all``."""
    return lookup_all(df, [Lookup(table, on, how)], probe)


def lookup_all(
    df: DataFrame, lookups: Sequence[Lookup], probe: DataFrame | None = None
) -> DataFrame:
    """Apply several lookups, all keyed on columns of ``df``, with at most one shared sampling pass.

    If ``df`` is expensive to compute, pass as ``probe`` a cheap DataFrame that contains all of its join keys, such as
    the scan it was derived from.
    """
    # Defer broadcast joins that add string columns until after the shuffles. The others can only make shuffles cheaper.
    pre_shuffle = []
    large_lookups = []
    post_shuffle = []
    for step in lookups:
        _check_key_types(df, step)
        adds_strings = any(
            "string" in dtype
            for name, dtype in step.table.dtypes
            if name not in step.on
        )
        is_large = step.is_narrowed or not should_broadcast(step.table)
        (
            large_lookups if is_large else post_shuffle if adds_strings else pre_shuffle
        ).append(step)

    if not large_lookups:
        return _join_small_tables(df, pre_shuffle + post_shuffle)
    return _join_small_tables(
        _join_large_tables(
            df, pre_shuffle, large_lookups, df if probe is None else probe
        ),
        post_shuffle,
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, may_shuffle: bool = False
) -> DataFrame:
    """Return a superset of the ``table`` rows that match ``keys_df`` on its columns, using null-safe equality.

    Spark shuffles an entire large table to outer-join or anti-join a few rows with it. If ``keys_df`` is
    small enough to broadcast, this leaves little more than the matching rows to shuffle. Only a hash of each
    key is sent, regardless of its length, so the columns must have the same types on both sides.

    ``may_shuffle`` allows a shuffle join for key sets too large to broadcast, which pays off if the result is reused often.
    """
    if should_broadcast(table):
        return table
    can_broadcast_keys = is_small(keys_df)
    if not (can_broadcast_keys or may_shuffle):
        return table
    key_hash = F.hash(*keys_df.columns)
    hashes_df = keys_df.select(key_hash.alias("_asked_key")).distinct()
    return table.join(
        (
            F.broadcast(hashes_df)
            if can_broadcast_keys
            else _with_shuffle_join_hint(hashes_df)
        ),
        key_hash == F.col("_asked_key"),
        "left_semi",
    )


def hot_key_condition(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate for the hot values of ``key`` (at most two per shuffle partition), or None if there are none."""
    [fan_out] = _find_hot_keys(df, [key])
    return _salt_bucket_count(key, fan_out) > 1 if fan_out else None


def _check_key_types(df: DataFrame, step: Lookup) -> None:
    """Reject mismatched join key types: equal values would hash differently, so salting would lose matches."""
    left_types = dict(df.dtypes)
    right_types = dict(step.table.dtypes)
    for column in step.on:
        if left_types[column] != right_types[column]:
            raise TypeError(
                f"join column {column} is {left_types[column]} here and {right_types[column]} in the table"
            )


def _join_small_tables(df: DataFrame, steps: Sequence[Lookup]) -> DataFrame:
    for step in steps:
        df = df.join(F.broadcast(step.table), list(step.on), step.how)
    return df


def _join_large_tables(
    df: DataFrame,
    broadcast_steps: Sequence[Lookup],
    steps: Sequence[Lookup],
    probe: DataFrame,
) -> DataFrame:
    """Join the large tables in ``steps``, applying ``broadcast_steps`` just before each row's first shuffle."""
    if is_small(probe):
        df = _join_small_tables(df, broadcast_steps)
        for step in steps:
            table = (
                step.table
                if step.is_narrowed
                else prefilter_by_keys(step.table, probe.select(*step.on))
            )
            df = df.join(_disable_broadcast(table), list(step.on), step.how)
        return df

    bloom_filters = _find_selective_screens(steps, probe)
    unfiltered_steps = [
        step for index, step in enumerate(steps) if index not in bloom_filters
    ]
    df, probe, unfiltered_steps = _resolve_parents(df, probe, unfiltered_steps)
    joins = _plan_joins(
        [*(steps[index] for index in bloom_filters), *unfiltered_steps], probe
    )
    # Each split rescans the input, so apply broadcast joins and salting only after splitting.
    *splits, remainder = (
        _add_salt_columns(_join_small_tables(split, broadcast_steps), joins)
        for split in _split_by_screens(df, steps, bloom_filters)
    )
    return (
        _join_parts(splits, remainder, joins)
        if splits
        else _apply_shuffle_joins(remainder, joins)
    )


def _resolve_parents(
    df: DataFrame, probe: DataFrame, steps: Sequence[Lookup]
) -> tuple[DataFrame, DataFrame, Sequence[Lookup]]:
    """Run the parent lookups on deduplicated parents, so that ``df`` needs one shuffle for all, without string keys.

    Returns ``df`` and ``probe`` with a parent hash column, and the steps with the parent lookups replaced by one lookup
    on that hash. The inputs are returned unchanged if no shuffle would be saved, or if parent hashes collide.
    """
    parent_steps, other_steps = [], []
    for step in steps:
        (parent_steps if step.is_parent and step.how == "left" else other_steps).append(
            step
        )
    if len(parent_steps) < 2:
        return df, probe, steps

    columns = list(dict.fromkeys(column for step in parent_steps for column in step.on))
    parent_hash = _parent_hash(columns)
    parents = materialize(
        df.select(*columns).distinct().withColumn(_PARENT, parent_hash),
        compression="zstd",
    )
    if not parents.groupBy(_PARENT).count().filter("count > 1").isEmpty():
        return df, probe, steps
    # Join the largest table first: it tends to have the longest strings, which then stay out of later shuffles.
    parent_steps.sort(key=lambda step: estimate_size_bytes(step.table), reverse=True)
    resolved = lookup_all(
        parents, [Lookup(step.table, step.on) for step in parent_steps]
    ).drop(*columns)
    return (
        df.withColumn(_PARENT, parent_hash),
        probe.withColumn(_PARENT, parent_hash),
        [Lookup(resolved, [_PARENT]), *other_steps],
    )


def _parent_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash functions skip nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _plan_joins(steps: Sequence[Lookup], probe: DataFrame) -> list[_SaltedJoin]:
    fan_outs = _find_hot_keys(probe, [step.on for step in steps])
    return [
        _SaltedJoin(step, fan_outs[index], f"_salt_{index}")
        for index, step in enumerate(steps)
    ]


def _join_parts(
    splits: Sequence[DataFrame], remainder: DataFrame, joins: Sequence[_SaltedJoin]
) -> DataFrame:
    """Apply ``joins[i:]`` to split ``i`` and ``joins[len(splits):]`` to ``remainder``, and union the results."""
    filtered_joins = joins[: len(splits)]
    unfiltered_joins = joins[len(splits) :]
    combined = splits[0]
    last_filtered_join = filtered_joins[-1]
    for join, split in zip(filtered_joins, splits[1:]):
        combined = union_all([_shuffle_join(combined, join), split])

    remaining_joins = []
    for join in unfiltered_joins:
        # Run parent joins first: a parent's rows compress well only until a shuffle on another key separates them.
        if join.step.is_parent and not last_filtered_join.step.is_parent:
            combined = _shuffle_join(combined, join)
            # Repartition explicitly: based on compressed size, Spark would put too many of these narrow rows in a task.
            remainder = _shuffle_join(
                remainder.repartition(
                    get_shuffle_partitions(remainder.sparkSession), *join.on
                ),
                join,
            )
        else:
            remaining_joins.append(join)
    return _apply_shuffle_joins(
        union_all([_shuffle_join(combined, last_filtered_join), remainder]),
        remaining_joins,
    )


def _split_by_screens(
    df: DataFrame, steps: Sequence[Lookup], bloom_filters: dict[int, KeyBloomFilter]
) -> Iterator[DataFrame]:
    """Split rows by the first Bloom filter they pass. Rows that pass none are yielded last."""
    for index, bloom_filter in bloom_filters.items():
        flagged = bloom_filter.mark(
            _with_key_hash(df, steps[index]), "_may_match"
        ).drop(_KEY_HASH)
        candidates, df = (
            flagged.filter(condition).drop("_may_match")
            for condition in ("_may_match", "NOT _may_match")
        )
        yield candidates
    yield df


def _find_selective_screens(
    steps: Sequence[Lookup], probe: DataFrame
) -> dict[int, KeyBloomFilter]:
    """Return the Bloom filters that reject most sampled rows, keyed by step index, most selective first."""
    bloom_filters = {
        index: bloom_filter
        for index, step in enumerate(steps)
        if step.may_lack_many and step.how == "left"
        if (
            bloom_filter := KeyBloomFilter.of(
                _with_key_hash(step.table, step), [_KEY_HASH]
            )
        )
    }
    if not bloom_filters:
        return {}
    sample = probe.sample(SAMPLE_FRACTION, seed=0)
    for index, bloom_filter in bloom_filters.items():
        sample = bloom_filter.mark(
            _with_key_hash(sample, steps[index]), f"_passes_{index}"
        )
    pass_rates = sample.selectExpr(
        *(f"coalesce(avg(int(_passes_{index})), 1)" for index in bloom_filters)
    ).first()
    return {
        index: bloom_filters[index]
        for rate, index in sorted(zip(pass_rates, bloom_filters))
        if rate <= MAX_SCREENED_SHARE
    }


def _with_key_hash(df: DataFrame, step: Lookup) -> DataFrame:
    """Add a hash of the join key, so that the Bloom filter does not hash long strings several times per row."""
    return df.withColumn(_KEY_HASH, F.xxhash64(*step.on))


def _find_hot_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> list[FanOut]:
    """For each join key, find the values that would fill more than half of an average shuffle partition."""
    # Prepend a constant sentinel to the key hashes. Its count gives the sample size.
    hashes = F.array(F.lit(0).cast("long"), *(F.xxhash64(*key) for key in keys))
    # Also the upper bound on the number of hot values per join key.
    n_half_partitions = 2 * get_shuffle_partitions(df.sparkSession)
    counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .select(F.posexplode(hashes).alias("place", "hash"))
        .groupBy("place", "hash")
        .agg(F.count("*").alias("sightings"))
        .filter(F.col("sightings") >= MIN_SIGHTINGS)
        .orderBy(F.desc("sightings"), "place")
        .take(1 + len(keys) * n_half_partitions)
    )
    fan_outs: list[FanOut] = [defaultdict(list) for _ in keys]
    for row in counts[1:]:
        skew_ratio = n_half_partitions * row.sightings / counts[0].sightings
        if skew_ratio > 1:
            fan_outs[row.place - 1][4 * 2 ** math.ceil(math.log2(skew_ratio))].append(
                row.hash
            )
    return fan_outs


def _add_salt_columns(df: DataFrame, joins: Sequence[_SaltedJoin]) -> DataFrame:
    # Unlike a random salt, this is stable across task retries. The partition ID spreads out exact duplicates.
    row_hash = F.hash(*df.columns).cast("long") + F.spark_partition_id()
    # Carrying the full hash would enlarge every shuffle. The salt is 0 except for hot keys, so it compresses very well.
    for step, fan_out, salt in joins:
        if fan_out:
            n_buckets = _salt_bucket_count(step.on, fan_out)
            df = df.withColumn(
                salt,
                F.when(n_buckets > 1, F.pmod(row_hash, n_buckets))
                .otherwise(0)
                .cast("int"),
            )
    return df


def _apply_shuffle_joins(df: DataFrame, joins: Sequence[_SaltedJoin]) -> DataFrame:
    for join in joins:
        df = _shuffle_join(df, join)
    return df


def _shuffle_join(df: DataFrame, join: _SaltedJoin) -> DataFrame:
    step, fan_out, salt = join
    table = step.table
    if fan_out:
        table = table.withColumn(
            salt,
            F.explode(F.sequence(F.lit(0), _salt_bucket_count(step.on, fan_out) - 1)),
        )
    return df.join(
        _with_shuffle_join_hint(table, sized_as=step.table), join.on, step.how
    ).drop(salt)


def _with_shuffle_join_hint(
    table: DataFrame, sized_as: DataFrame | None = None
) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the large side, but only if each table partition fits in memory."""
    fits_in_memory = is_small(
        table if sized_as is None else sized_as,
        pieces=get_shuffle_partitions(table.sparkSession),
    )
    return table.hint("shuffle_hash") if fits_in_memory else _disable_broadcast(table)


def _disable_broadcast(table: DataFrame) -> DataFrame:
    """Force a sort-merge join if Spark would otherwise broadcast a large table because of its small compressed size."""
    return table.hint("merge") if looks_small(table) else table


def _salt_bucket_count(key: Sequence[str], fan_out: FanOut) -> Column:
    """Return the salt bucket count for a row's key. Hashes are passed as a SQL string to avoid one Py4J call each."""
    bucket_count_expr = F.lit(1)
    for n_buckets, hashes in fan_out.items():
        hash_literals = ", ".join(f"{value}L" for value in hashes)
        bucket_count_expr = F.when(
            F.expr(f"xxhash64({quote_columns(key)}) IN ({hash_literals})"), n_buckets
        ).otherwise(bucket_count_expr)
    return bucket_count_expr
