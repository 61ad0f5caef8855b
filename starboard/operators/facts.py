"""Lookups between natural and surrogate keys, for building facts from staged rows and denormalizing them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.functions.columns import all_not_null, alias_expressions
from starboard.model import DOCUMENT_COLUMNS, Dimension, Fact
from starboard.operators.calendar import with_date_key, with_fulldate
from starboard.operators.fingerprints import fingerprint, fingerprint_column_name
from starboard.operators.flatten import is_nested, explode_applicants
from starboard.operators.grouping import union_all
from starboard.operators.keys import cluster_by_range
from starboard.operators.lookup import Lookup, hot_key_condition, lookup_all
from starboard.operators.members import union_members
from starboard.operators.sizes import looks_small

Members = Mapping[Dimension, DataFrame]

READABLE_COLUMNS = (
    "fact_table",
    "load_id",
    "company_name",
    "company_sector",
    "job_id",
    "title",
    "city",
    "advert_id",
    "apply_url",
    "status",
    "first_name",
    "last_name",
    "fulldate",
    "measure",
)


def with_member_keys(
    staged: DataFrame,
    members: Members,
    probe: DataFrame | None = None,
    may_lack_many: bool = False,
    narrowed: Collection[Dimension] = (),
) -> DataFrame:
    """Add each dimension's surrogate key. Unmatched rows get null; duplicate members produce one row per match.

    Set ``may_lack_many`` if the rows have not been loaded into the dimensions. It affects only performance.
    If they have been loaded, ``fingerprint_members`` can be applied first to avoid shuffling the natural keys.
    ``narrowed`` lists dimensions already filtered by ``get_referenced_members``, which need no further prefiltering.
    """
    lookups, fingerprint_cols = [], {}
    for dimension, dim_df in members.items():
        is_prefiltered = dimension in narrowed
        if (name := fingerprint_column_name(dimension)) in dim_df.columns:
            fingerprint_cols[name] = fingerprint(dimension.staged)
            lookups.append(Lookup(dim_df, [name], is_narrowed=is_prefiltered))
        else:
            lookup_df = dim_df.selectExpr(
                dimension.key,
                *alias_expressions(dimension.natural_key, dimension.staged),
            )
            # Loads already handle repeated document values by using nested rows and fingerprints.
            is_parent = may_lack_many and dimension.is_per_document
            lookups.append(
                Lookup(
                    lookup_df,
                    dimension.staged,
                    "left",
                    may_lack_many,
                    is_prefiltered,
                    is_parent,
                )
            )
    probe = None if probe is None else probe.withColumns(fingerprint_cols)
    return lookup_all(staged.withColumns(fingerprint_cols), lookups, probe).drop(
        *fingerprint_cols
    )


def with_member_names(
    facts: DataFrame, members: Members, probe: DataFrame | None = None
) -> DataFrame:
    """Add each dimension's natural key, aliased to its labels. Null or unmatched surrogate keys produce nulls.

    Document-level dimensions are joined last: their long, repeated strings compress poorly if shuffled by applicant.
    """
    lookups = [
        Lookup(
            df.selectExpr(
                dimension.key,
                *alias_expressions(dimension.natural_key, dimension.labels),
            ),
            [dimension.key],
        )
        for dimension, df in sorted(
            members.items(), key=lambda item: item[0].is_per_document
        )
    ]
    return lookup_all(facts, lookups, probe)


def build_fact_rows(
    staged: DataFrame,
    fact: Fact,
    members: Members,
    days: DataFrame | None = None,
    by_load: bool = False,
    narrowed: Collection[Dimension] = (),
) -> DataFrame:
    """Build a fact's distinct key and measure combinations per load, with date keys from the calendar ``days``.

    Each join replaces strings with an integer key, so rows are narrowest when deduplicated. For nested rows,
    document-level keys are resolved before exploding applicants. Flat rows go through every join, so their timestamp
    is converted to a date key first. If ``by_load`` is set, ``cluster_by_range`` clusters the result by ``load_id``.
    See ``with_member_keys`` for ``narrowed``.
    """
    members, with_keys = _members_for_fact(fact, members), partial(
        with_member_keys, narrowed=narrowed
    )
    if is_nested(staged) and not fact.is_per_document:
        doc_cols = (name for name in fact.staged if name in DOCUMENT_COLUMNS)
        docs = staged.selectExpr("load_id", *doc_cols, "applicants")
        doc_dims = {
            dimension: dim_df
            for dimension, dim_df in members.items()
            if dimension.is_per_document
        }
        applicant_dims = {
            dimension: dim_df
            for dimension, dim_df in members.items()
            if dimension not in doc_dims
        }
        resolved = with_keys(
            explode_applicants(with_keys(docs, doc_dims)),
            applicant_dims,
            probe=explode_applicants(docs),
        )
        resolved = with_date_key(resolved, fact.staged_epoch, fact.date_key, days)
    else:
        df = staged.selectExpr("load_id", *fact.staged)
        resolved = with_keys(
            with_date_key(df, fact.staged_epoch, fact.date_key, days), members, probe=df
        )
    facts = resolved.selectExpr(
        *fact.foreign_keys, f"{fact.staged_measure} AS {fact.measure}", "load_id"
    )
    if by_load and _can_use_single_shuffle(staged, fact, members, days):
        return cluster_by_range(facts, "load_id", distinct=True)
    return (
        cluster_by_range(facts.distinct(), "load_id") if by_load else facts.distinct()
    )


def denormalize_facts(
    facts: Mapping[Fact, DataFrame], members: Members, days: DataFrame | None = None
) -> DataFrame:
    """Union both fact tables into one schema, replacing surrogate keys with natural keys and dates."""
    dfs = (
        with_fulldate(
            with_member_names(fact_df, _members_for_fact(fact, members)),
            fact.date_key,
            days,
        ).selectExpr("*", f"'{fact.name}' AS fact_table", f"{fact.measure} AS measure")
        for fact, fact_df in facts.items()
    )
    return union_all(dfs).select(*READABLE_COLUMNS)


def stack_member_keys(facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Unpivot the facts into one (``dim_table``, ``member_key``) row per non-null dimension reference."""
    dfs = (
        fact_df.unpivot(
            [],
            [
                F.col(dimension.key).alias(dimension.name)
                for dimension in fact.dimensions
            ],
            "dim_table",
            "member_key",
        )
        for fact, fact_df in facts.items()
    )
    return union_all(dfs).filter(F.isnotnull("member_key"))


def count_member_usage(members: Members, facts: Mapping[Fact, DataFrame]) -> DataFrame:
    """Compute ``n_facts`` for each stored or referenced (``dim_table``, ``member_key``), scanning each table once.

    ``insert_date`` and ``is_complete`` come from the dimension member and are null for orphaned keys.
    """
    return (
        union_all([union_members(members), stack_member_keys(facts)])
        .groupBy("dim_table", "member_key")
        .agg(
            F.max("insert_date").alias("insert_date"),
            F.max("is_complete").alias("is_complete"),
            F.count_if(F.isnull("is_complete")).alias("n_facts"),
        )
    )


def _can_use_single_shuffle(
    staged: DataFrame, fact: Fact, members: Members, days: DataFrame | None
) -> bool:
    """Return whether the facts can be deduplicated and clustered in the same shuffle.

    Finding the range boundaries recomputes everything since the last shuffle, so at least one join must be a shuffle
    join. Also, no fact row may have enough duplicates to overload a single task.
    """
    if looks_small(staged) or all(map(looks_small, members.values())):
        return False
    df = (
        explode_applicants(staged)
        if is_nested(staged) and not fact.is_per_document
        else staged
    )
    key_hashes = {
        dim.key: F.when(all_not_null(dim.staged), F.xxhash64(*dim.staged))
        for dim in members
    }
    hashed_df = with_date_key(
        df.withColumns(key_hashes), fact.staged_epoch, fact.date_key, days
    )
    return (
        hot_key_condition(
            hashed_df, ["load_id", *fact.foreign_keys, fact.staged_measure]
        )
        is None
    )


def _members_for_fact(fact: Fact, members: Members) -> Members:
    return {dimension: members[dimension] for dimension in fact.dimensions}
