"""Test reports and audits against hand-computed results on a small synthetic star schema."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starboard.model import FACT_ADVERT, FACT_APPLICANT, SCHEMAS
from starboard.plans import audits, reports
from tests.support import assert_same_rows, collect_rows, write_tables

FIRST_RUN = datetime(2023, 1, 1)
SECOND_RUN = datetime(2023, 1, 2)

# The date key 5 is Monday 5 January 2009, 19 is two weeks later, and 40 is Monday 9 February.
STAR = {
    "dim_company": [(1, "Acme", "Food"), (2, "Bolt", "Tools"), (7, "Acme", "Food")],
    "dim_job": [(1, "j1", "Baker"), (2, "j1", "Head baker"), (3, "j2", "Smith")],
    "dim_status": [(1, "Active"), (2, "Closed")],
    "dim_location": [(1, "Lyon")],
    "dim_advert": [(1, "a1", "u1"), (2, "a2", "u2")],
    "dim_applicant": [(1, "Ada", "Lane"), (2, "Bo", "Lane")],
    # Leading columns: fact key, advert, company, job, status, location, date key, active days.
    FACT_ADVERT.name: [
        (1, 1, 1, 1, 1, 1, 5, 30, FIRST_RUN, "a"),
        (2, 1, 1, 2, 2, 1, 5, 2, FIRST_RUN, "b"),
        (3, 2, 2, 3, 1, 1, 6, 0, FIRST_RUN, "c"),
    ],
    # Leading columns: fact key, company, job, location, date key, applicant, age.
    # Row 2 duplicates row 1, and applicant 9 is an orphaned key (its dimension row was deleted).
    FACT_APPLICANT.name: [
        (1, 1, 1, 1, 6, 1, 20, FIRST_RUN, "a"),
        (2, 1, 1, 1, 6, 1, 20, SECOND_RUN, "a"),
        (3, 1, 2, 1, 19, 2, 40, FIRST_RUN, "b"),
        (4, 2, 3, 1, 40, 1, 999, FIRST_RUN, "b"),
        (5, 1, 2, 1, None, 9, None, FIRST_RUN, "b"),
    ],
}
STAGED = [
    {
        "load_id": "a",
        "adverts_status": "Clôturée",
        "adverts_publicationdatetime": 1_500_000_000_000,
    },
    {
        "load_id": "a",
        "adverts_status": "Inactive",
        "adverts_publicationdatetime": 0,
        "applicants_applicationdate": -1,
    },
]

EXPECTED = {
    reports.top_companies_per_city: [
        ("Lyon", 1, "Acme", 3, 0.75),
        ("Lyon", 2, "Bolt", 1, 0.25),
    ],
    reports.applications_rollup: [
        (0, None, None, None, 4, 3, 3),
        (1, "Food", None, None, 3, 3, 2),
        (2, "Food", 2009, None, 2, 2, 2),
        (3, "Food", 2009, 1, 2, 2, 2),
        (2, "Food", None, None, 1, 1, 1),
        (3, "Food", None, None, 1, 1, 1),
        (1, "Tools", None, None, 1, 1, 1),
        (2, "Tools", 2009, None, 1, 1, 1),
        (3, "Tools", 2009, 2, 1, 1, 1),
    ],
    reports.job_response: [
        ("j1", 1, 3, date(2009, 1, 5), date(2009, 1, 6), 1),
        ("j2", 1, 1, date(2009, 1, 6), date(2009, 2, 9), 34),
    ],
    reports.applicant_ages_by_sector: [
        ("Food", 3, 2, 30.0, 10.0, 25.0, 30.0, 35.0),
        ("Tools", 1, 0, *[None] * 5),
    ],
    reports.daily_open_adverts: [
        ("Food", date(2009, 1, 5), 1, 1),
        ("Food", date(2009, 1, 6), 1, 0),
    ],
    reports.weekly_application_trend: [
        ("Food", date(2009, 1, 5), 1, None, 1.0),
        ("Food", date(2009, 1, 12), 0, -1, 0.5),
        ("Food", date(2009, 1, 19), 1, 1, 2 / 3),
        ("Tools", date(2009, 2, 9), 1, None, 1.0),
    ],
    reports.attribute_applications: [
        (1, 1, 1, True),
        (2, 1, 1, True),
        (3, 1, 14, False),
        (4, 2, 34, False),
        (5, None, None, None),
    ],
    reports.applicant_cohorts: [
        (date(2009, 1, 1), 0, 2, 2, 1.0),
        (date(2009, 1, 1), 1, 1, 2, 0.5),
    ],
    audits.duplicate_natural_keys: [("dim_company", "Acme", "Food", 2, 1, 7, True)],
    audits.unused_dim_members: [("dim_company", 7, None, True)],
    audits.load_reconciliation: [
        ("a", 1, 2, 1, 2, 0, "repeated"),
        ("b", 1, 3, 1, 1, 1, "ok"),
        ("c", 1, 0, 1, 0, 1, "unfinished"),
    ],
    audits.unresolved_keys: [
        *((FACT_ADVERT.name, key, 3, 0, 0, 0) for key in FACT_ADVERT.foreign_keys),
        *(
            (FACT_APPLICANT.name, key, 5, 0, 0, 0)
            for key in ("dim_company_id", "dim_job_id", "dim_location_id")
        ),
        (FACT_APPLICANT.name, "application_date_id", 5, 1, 0, 1),
        (FACT_APPLICANT.name, "dim_applicant_id", 5, 0, 1, 1),
    ],
    audits.length_violations: [("a", "adverts_status", "Clôturée", 8, 10, 1)],
    audits.calendar_misses: [
        (
            "a",
            "adverts_publicationdatetime",
            "milliseconds",
            1,
            1_500_000_000_000,
            1_500_000_000_000,
            None,
        ),
        ("a", "adverts_publicationdatetime", "before", 1, 0, 0, date(1970, 1, 1)),
        ("a", "applicants_applicationdate", "missing", 1, None, None, None),
        ("a", "applicants_applicationdate", "before", 1, -1, -1, date(1969, 12, 31)),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    tables = {
        name: [dict(zip(SCHEMAS[name].names, row)) for row in rows]
        for name, rows in STAR.items()
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), staged_rows=STAGED, **tables)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_dir, query):
    assert_same_rows(collect_rows(query(spark, tiny_dir)), EXPECTED[query])
