"""Entity resolution: identify the applications that come from the same person.

The applicant dimension is keyed by name, so one person can map to several members and one member to several people.
There are no pairwise comparisons of applications. Each rule is an aggregation or a scan over years, months or
locations, whose number is bounded even for the most common name.

1. Names are normalized to ignore case, accents, spacing and punctuation.
2. Records with the same name are split by birth year. Application year minus age differs by one before and after
   a birthday, so two adjacent years are merged if a single birthday is consistent with both.
3. Records with the same name and birth year are split at a long inactivity gap, unless a location appears both
   before and after it.
4. They are also split if they have different home locations at the same time. A home is a location applied to more
   than once, and at least half as often as the most frequent one. Consecutive homes are treated as a relocation.
5. An application without a valid age or date is assigned to the most frequent person of that name in its location,
   falling back to the most frequent in its quarter, then overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.functions.dates import date_from_key
from starboard.functions.text import fold_name
from starboard.model import PLAUSIBLE_AGES
from starboard.operators.grouping import union_all
from starboard.operators.lookup import Lookup, lookup, lookup_all
from starboard.storage.scratch import materialize

INACTIVITY_GAP_MONTHS = 12

_ACTIVITY_PERIOD_KEY = ("name", "birth_year", "spell")
# Join keys for matching applications without an age to a person, from strongest to weakest.
_FALLBACK_MATCH_KEYS = {
    "place": ["name", "place"],
    "time": ["name", "quarter"],
    "name": ["name"],
}


def resolve_people(
    facts: DataFrame, applicants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per application fact, with ``person_id``, ``person_name``, ``birth_year`` and ``matched_by``.

    ``person_id`` is the key of the person's first fact with an age, or of their first fact if none has one.
    ``matched_by`` is the rule that decided the match: ``age``, ``place``, ``time`` or ``name``. Facts without a full
    name are unmatched and have nulls in all four columns.
    """
    observations = materialize(_build_observations(facts, applicants, locations))
    activity = materialize(
        observations.filter("name IS NOT NULL")
        .groupBy("name", "born", "month", "quarter", "place")
        .agg(
            F.count("*").alias("n_facts"),
            F.min("fact_id").alias("first_fact"),
            F.min("day_of_year").alias("earliest_day"),
            F.max("day_of_year").alias("latest_day"),
            F.expr("bit_count(bit_or(shiftleft(1L, day_of_year % 100))) AS n_days"),
        )
    )
    resolved = materialize(_with_person_identity(activity))

    join_key = F.struct("name", "born", "month", "place").alias("trace")
    age_matches = resolved.filter("born IS NOT NULL").select(
        join_key, F.col("person").alias("by_age")
    )
    with_age = observations.filter("born IS NOT NULL").select(
        "fact_id", "dim_applicant_id", join_key
    )
    fallbacks = [
        Lookup(_most_frequent_person(resolved, keys, f"by_{rule}"), keys)
        for rule, keys in _FALLBACK_MATCH_KEYS.items()
    ]
    # A match on age always takes precedence, so only facts without an age go through the fallback joins.
    matched = [
        lookup(with_age, age_matches, ["trace"]).withColumn(
            "name", F.col("trace.name")
        ),
        lookup_all(observations.filter("born IS NULL"), fallbacks),
    ]
    match_rules = ["age", *_FALLBACK_MATCH_KEYS]
    person = F.coalesce(*(f"by_{rule}" for rule in match_rules))
    return union_all(matched).select(
        F.col("fact_id").alias("fact_job_applicant_id"),
        "dim_applicant_id",
        person["id"].alias("person_id"),
        F.col("name").alias("person_name"),
        person["birth_year"].alias("birth_year"),
        F.coalesce(
            *(F.when(F.isnotnull(f"by_{rule}"), rule) for rule in match_rules)
        ).alias("matched_by"),
    )


def _build_observations(
    facts: DataFrame, applicants: DataFrame, locations: DataFrame
) -> DataFrame:
    full_name = F.concat(
        fold_name(F.col("first_name")), F.lit(" "), fold_name(F.col("last_name"))
    )
    name_lookup = Lookup(
        applicants.select("dim_applicant_id", full_name.alias("name")),
        ["dim_applicant_id"],
    )
    city_lookup = Lookup(
        locations.select("dim_location_id", fold_name(F.col("city")).alias("place")),
        ["dim_location_id"],
    )
    application_date = date_from_key(F.col("application_date_id"))
    applications = facts.select(
        F.col("fact_job_applicant_id").alias("fact_id"),
        "dim_applicant_id",
        "dim_location_id",
        F.when(
            F.col("age").between(*PLAUSIBLE_AGES),
            F.year(application_date) - F.col("age"),
        ).alias("born"),
        F.trunc(application_date, "month").alias("month"),
        F.trunc(application_date, "quarter").alias("quarter"),
        (F.month(application_date) * 100 + F.dayofmonth(application_date)).alias(
            "day_of_year"
        ),
    )
    return lookup_all(applications, [name_lookup, city_lookup]).drop("dim_location_id")


def _with_person_identity(activity: DataFrame) -> DataFrame:
    """Add ``person``, a struct of ``id`` and ``birth_year``. It is null for activity rows without an age."""
    with_age = activity.filter("born IS NOT NULL")
    with_birth_year = lookup(
        with_age, _estimate_birth_years(with_age), ["name", "born"]
    )
    with_period = materialize(
        _with_activity_period(with_birth_year)
        .withColumn("site", F.struct("place"))
        .drop("place")
    )
    resolved = lookup(
        with_period,
        _assign_people_by_location(with_period),
        [*_ACTIVITY_PERIOD_KEY, "site"],
    ).withColumn("place", F.col("site.place"))
    output_columns = (
        "name",
        "born",
        "month",
        "quarter",
        "place",
        "n_facts",
        "first_fact",
        "person",
    )
    return union_all([resolved, activity.filter("born IS NULL")]).select(
        *output_columns
    )


def _estimate_birth_years(activity: DataFrame) -> DataFrame:
    """Estimate the ``birth_year`` for each ``name`` and ``born``.

    Consecutive compatible years are merged in pairs, starting from the earliest.
    """
    by_year = Window.partitionBy("name").orderBy("born")
    is_before_birthday = (F.lag("born").over(by_year) == F.col("born") - 1) & (
        F.col("latest_day") < F.lag("earliest_day").over(by_year)
    )
    return (
        activity.groupBy("name", "born")
        .agg(
            F.min("earliest_day").alias("earliest_day"),
            F.max("latest_day").alias("latest_day"),
        )
        .withColumn(
            "starts_run", F.when(is_before_birthday, None).otherwise(F.col("born"))
        )
        .withColumn("run", F.max("starts_run").over(by_year))
        .selectExpr("name", "born", "born - pmod(born - run, 2) AS birth_year")
    )


def _with_activity_period(activity: DataFrame) -> DataFrame:
    """Sessionize each ``name`` and ``birth_year`` on long inactivity gaps, adding the period number as ``spell``.

    Each window partition has at most two rows per month and location, regardless of the number of facts.
    """
    partition_keys = ["name", "birth_year"]
    last_month_at_location = F.max("month").over(
        Window.partitionBy(*partition_keys, "place")
    )
    by_month = Window.partitionBy(*partition_keys).orderBy("month")
    active_until = F.max("until").over(
        by_month.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        activity.repartition(*partition_keys)
        .withColumn(
            "until",
            F.when(F.isnull("place"), F.col("month")).otherwise(last_month_at_location),
        )
        .withColumn(
            "follows_silence",
            F.col("month") > F.add_months(active_until, INACTIVITY_GAP_MONTHS),
        )
        .select(
            *activity.columns,
            F.count_if("follows_silence").over(by_month).alias("spell"),
        )
    )


def _assign_people_by_location(activity: DataFrame) -> DataFrame:
    """Assign a ``person`` to each location in an activity period. Non-home locations go to the first resident."""
    year_offset = F.year("month") * 10_000
    intervals = (
        activity.repartition(*_ACTIVITY_PERIOD_KEY)
        .groupBy(*_ACTIVITY_PERIOD_KEY, "site")
        .agg(
            F.min(year_offset + F.col("earliest_day")).alias("since"),
            F.max(year_offset + F.col("latest_day")).alias("until"),
            F.sum("n_days").alias("n_days"),
            F.min("first_fact").alias("first_fact"),
        )
    )
    max_days = F.max(F.when(F.isnotnull("site.place"), F.col("n_days"))).over(
        Window.partitionBy(*_ACTIVITY_PERIOD_KEY)
    )
    is_home = (
        F.isnotnull("site.place")
        & (F.col("n_days") > 1)
        & (2 * F.col("n_days") >= max_days)
    )
    periods = (
        intervals.withColumn("is_home", is_home)
        .groupBy(*_ACTIVITY_PERIOD_KEY)
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("since", "until", "site", "is_home", "first_fact")
                )
            ).alias("stays")
        )
    )
    assigned = periods.select(
        *_ACTIVITY_PERIOD_KEY,
        F.inline(
            F.arrays_zip(
                "stays", _assign_resident_numbers(F.col("stays")).alias("resident")
            )
        ),
    )
    first_fact = F.min("stays.first_fact").over(
        Window.partitionBy(*_ACTIVITY_PERIOD_KEY, "resident")
    )
    return assigned.select(
        *_ACTIVITY_PERIOD_KEY,
        "stays.site",
        F.struct(first_fact.alias("id"), "birth_year").alias("person"),
    )


def _assign_resident_numbers(intervals: Column) -> Column:
    """Assign a resident number to each interval by greedy interval partitioning.

    A home interval goes to the first resident whose previous one has ended, or else to a new resident.
    All other intervals go to resident 1.
    """

    def assign_interval(acc: Column, interval: Column) -> Column:
        end_dates = F.array_append(acc["until"], 0)
        first_free = F.array_position(
            F.transform(end_dates, lambda end: end < interval["since"]), True
        ).cast("int")
        updated_ends = F.transform(
            end_dates,
            lambda end, i: F.when(i + 1 == first_free, interval["until"]).otherwise(
                end
            ),
        )
        return F.struct(
            F.when(interval["is_home"], F.array_remove(updated_ends, 0))
            .otherwise(acc["until"])
            .alias("until"),
            F.array_append(
                acc["residents"], F.when(interval["is_home"], first_free).otherwise(1)
            ).alias("residents"),
        )

    initial_state = F.struct(F.array(), F.array()).cast(
        "struct<until: array<int>, residents: array<int>>"
    )
    return F.aggregate(intervals, initial_state, assign_interval)["residents"]


def _most_frequent_person(
    resolved: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Return the person with the most facts for each value of ``keys``.

    When matching on name alone, a name that never appears with an age is treated as one person.
    """
    counts = resolved.groupBy(*keys, "person").agg(
        F.sum("n_facts").alias("n_facts"), F.min("first_fact").alias("first_fact")
    )
    person = F.expr(
        "max_by(person, struct(n_facts, person.id)) FILTER (WHERE person IS NOT NULL)"
    )
    if keys == ["name"]:
        person = F.coalesce(
            person, F.expr("struct(min(first_fact) AS id, int(NULL) AS birth_year)")
        )
    return counts.groupBy(*keys).agg(person.alias(output_column))
