"""Reference SQL for the queries in ``loads``.

New surrogate key values are arbitrary, so those columns are omitted from the expected results.
"""

from starboard.plans.shared_sql import (
    ALL_MEMBERS,
    CALENDAR,
    STAGED_FILES,
    STAGED_KEYS,
    STAGED_LINES,
    STAGED_POSTINGS,
    STAGED_TABLE,
)

_MEMBER_JOINS = """
    LEFT JOIN (FROM known WHERE dim_table = 'dim_company') AS c ON c.value_1 = company AND c.value_2 = sector
    LEFT JOIN (FROM known WHERE dim_table = 'dim_job') AS j ON j.value_1 = id AND j.value_2 = title
    LEFT JOIN (FROM known WHERE dim_table = 'dim_status') AS s ON s.value_1 = adverts_status
    LEFT JOIN (FROM known WHERE dim_table = 'dim_location') AS l ON l.value_1 = city
    LEFT JOIN (FROM known WHERE dim_table = 'dim_advert') AS a
        ON a.value_1 = adverts_id AND a.value_2 = adverts_applyurl
    LEFT JOIN (FROM known WHERE dim_table = 'dim_applicant') AS p
        ON p.value_1 = applicants_firstname AND p.value_2 = applicants_lastname
    LEFT JOIN calendar AS published ON published.date_key = adverts_publicationdatetime // 86400 - 14244
    LEFT JOIN calendar AS applied ON applied.date_key = applicants_applicationdate // 86400 - 14244"""

# CTEs that derive ``new_members``, ``advert_facts`` and ``applicant_facts`` from ``staged`` and existing ``members``.
_LOAD = f"""{CALENDAR}, {STAGED_KEYS},
new_members AS (
    SELECT dim_table, value_1, value_2, min(load_id) AS load_id
    FROM staged_keys AS k
    WHERE is_complete AND NOT EXISTS (
        FROM members AS m
        WHERE m.dim_table = k.dim_table AND m.value_1 = k.value_1 AND m.value_2 IS NOT DISTINCT FROM k.value_2
    )
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT dim_table, value_1, value_2, load_id FROM staged_keys WHERE NOT is_complete
),
known AS (
    SELECT dim_table, member_key::VARCHAR AS member, value_1, value_2 FROM members
    UNION ALL SELECT dim_table, 'new', value_1, value_2 FROM new_members
),
advert_facts AS (
    SELECT DISTINCT 'fact_job_advert' AS fact_table, load_id,
        [a.member, c.member, j.member, s.member, l.member] AS copies,
        c.value_1 AS company_name, c.value_2 AS company_sector, j.value_1 AS job_id, j.value_2 AS title,
        l.value_1 AS city, a.value_1 AS advert_id, a.value_2 AS apply_url, s.value_1 AS status,
        published.date_key, published.fulldate, adverts_activedays AS measure
    FROM staged {_MEMBER_JOINS}
),
applicant_facts AS (
    SELECT DISTINCT 'fact_job_applicant' AS fact_table, load_id,
        [c.member, j.member, l.member, p.member] AS copies,
        c.value_1 AS company_name, c.value_2 AS company_sector, j.value_1 AS job_id, j.value_2 AS title,
        l.value_1 AS city, p.value_1 AS first_name, p.value_2 AS last_name,
        applied.date_key, applied.fulldate, applicants_age AS measure
    FROM staged {_MEMBER_JOINS}
),
added AS (
    SELECT dim_table AS table_name, load_id FROM new_members
    UNION ALL SELECT fact_table, load_id FROM advert_facts
    UNION ALL SELECT fact_table, load_id FROM applicant_facts
)"""

INTO_STORED_STAR = f"{ALL_MEMBERS}, {_LOAD}"
INTO_EMPTY_STAR = f"""
members AS (SELECT '' AS dim_table, 0 AS member_key, '' AS value_1, '' AS value_2 WHERE false), {_LOAD}"""

_STAR_TABLES = """['dim_company', 'dim_job', 'dim_status', 'dim_location', 'dim_advert', 'dim_applicant',
    'fact_job_advert', 'fact_job_applicant']"""

_READABLE_FACTS = """
SELECT fact_table, load_id, company_name, company_sector, job_id, title, city, advert_id, apply_url, status,
    first_name, last_name, fulldate, measure
FROM (FROM advert_facts UNION ALL BY NAME FROM applicant_facts)"""

STAR_LOAD = f"WITH {STAGED_FILES}, {INTO_STORED_STAR} {_READABLE_FACTS}"

STAR_BACKFILL = f"WITH {STAGED_POSTINGS}, {INTO_EMPTY_STAR} {_READABLE_FACTS}"

STAR_LOAD_RESUME = f"""
WITH {STAGED_FILES}, {INTO_STORED_STAR},
stored AS (
    SELECT dim_table AS table_name FROM members
    UNION ALL SELECT 'fact_job_advert' FROM fact_job_advert
    UNION ALL SELECT 'fact_job_applicant' FROM fact_job_applicant
)
SELECT name AS table_name,
    (SELECT count(*) FROM stored WHERE table_name = name) AS rows_before,
    (SELECT count(*) FROM (FROM stored UNION ALL BY NAME FROM added) WHERE table_name = name) AS rows_after
FROM (SELECT unnest({_STAR_TABLES}) AS name)"""

STAGING_TO_STAR = f"""
WITH {STAGED_TABLE}, {INTO_STORED_STAR}
SELECT load_id, table_name, count(added.load_id) AS rows_added
FROM (SELECT load_id, unnest({_STAR_TABLES}) AS table_name FROM (SELECT DISTINCT load_id FROM staged))
LEFT JOIN added USING (load_id, table_name)
GROUP BY ALL"""

STAR_LOAD_REPLAY = f"""
WITH {STAGED_TABLE}, {INTO_STORED_STAR},
stored AS (
    SELECT 'fact_job_advert' AS fact_table, load_id, active_days AS measure FROM fact_job_advert
    UNION ALL SELECT 'fact_job_applicant', load_id, age FROM fact_job_applicant
),
afterwards AS (
    FROM stored WHERE load_id NOT IN (SELECT load_id FROM staged)
    UNION ALL SELECT fact_table, load_id, measure FROM advert_facts
    UNION ALL SELECT fact_table, load_id, measure FROM applicant_facts
)
SELECT fact_table, load_id, coalesce(n_stored, 0) AS rows_before, count(*) AS rows_after,
    sum(measure)::BIGINT AS measure_sum
FROM afterwards
LEFT JOIN (SELECT fact_table, load_id, count(*) AS n_stored FROM stored GROUP BY ALL) USING (fact_table, load_id)
GROUP BY ALL"""

STAR_LOAD_VALIDATED = f"""
WITH measured AS (
    WITH {STAGED_POSTINGS}
    SELECT *, coalesce(
        greatest(strlen(id), strlen(adverts_id)) > 36 OR strlen(adverts_status) > 8 OR strlen(adverts_applyurl) > 2500
        OR greatest(strlen(title), strlen(company), strlen(sector), strlen(city), strlen(applicants_firstname),
            strlen(applicants_lastname)) > 255,
        false) AS is_rejected
    FROM staged
),
staged AS (FROM measured WHERE NOT is_rejected), {INTO_STORED_STAR}
SELECT load_id, count(*) AS n_documents,
    (SELECT count(*) FROM measured WHERE load_id = postings.load_id) AS n_staged,
    (SELECT count(*) FROM measured WHERE load_id = postings.load_id AND is_rejected) AS n_rejected,
    (SELECT count(*) FROM advert_facts WHERE load_id = postings.load_id) AS n_advert_facts,
    (SELECT count(*) FROM applicant_facts WHERE load_id = postings.load_id) AS n_applicant_facts
FROM postings
GROUP BY load_id"""

_IN_SECONDS = """coalesce(
    [{0} // ticks FOR ticks IN [1000, 1000000, 1000000000] IF {0} // ticks BETWEEN 1230768000 AND 2176847999][1], {0}
) AS {0}"""

STAR_LOAD_RESCALED = f"""
WITH staged AS (
    SELECT * REPLACE (
            {_IN_SECONDS.format("adverts_publicationdatetime")}, {_IN_SECONDS.format("applicants_applicationdate")}
        ),
        staged_rows.adverts_publicationdatetime AS given_publication,
        staged_rows.applicants_applicationdate AS given_application
    FROM staged_rows
), {INTO_STORED_STAR},
rescaled AS (
    SELECT 'fact_job_advert' AS fact_table, load_id FROM staged WHERE given_publication != adverts_publicationdatetime
    UNION ALL SELECT 'fact_job_applicant', load_id FROM staged WHERE given_application != applicants_applicationdate
)
SELECT fact_table, load_id, coalesce(n, 0) AS n_rescaled, count(*) AS n_facts, count(*) - count(date_key) AS n_undated
FROM (FROM advert_facts UNION ALL BY NAME FROM applicant_facts)
LEFT JOIN (SELECT fact_table, load_id, count(*) AS n FROM rescaled GROUP BY ALL) USING (fact_table, load_id)
GROUP BY ALL"""

STAR_LOAD_LINES = f"""
WITH {STAGED_LINES}, {INTO_STORED_STAR}
SELECT load_id, count(*) AS n_lines,
    (SELECT count(*) FROM checked WHERE load_id = posting_lines.load_id AND NOT fits) AS n_corrupt,
    (SELECT count(*) FROM advert_facts WHERE load_id = posting_lines.load_id) AS n_advert_facts,
    (SELECT count(*) FROM applicant_facts WHERE load_id = posting_lines.load_id) AS n_applicant_facts
FROM posting_lines
GROUP BY load_id"""

_LOAD_TIME = "TIMESTAMP '2025-01-01 00:00:00' AS insert_date"


def _new_members_sql(dim_table: str, columns: str) -> str:
    return f"""
WITH {STAGED_TABLE}, {INTO_STORED_STAR}
SELECT {columns}, {_LOAD_TIME} FROM new_members WHERE dim_table = '{dim_table}'"""


NEW_COMPANIES = _new_members_sql(
    "dim_company", "value_1 AS company_name, value_2 AS company_sector"
)
NEW_JOBS = _new_members_sql("dim_job", "value_1 AS id, value_2 AS title")
NEW_STATUSES = _new_members_sql("dim_status", "value_1 AS status")
NEW_LOCATIONS = _new_members_sql("dim_location", "value_1 AS city")
NEW_ADVERTS = _new_members_sql("dim_advert", "value_1 AS id, value_2 AS apply_url")
NEW_APPLICANTS = _new_members_sql(
    "dim_applicant", "value_1 AS first_name, value_2 AS last_name"
)

NEW_ADVERT_FACTS = f"""
WITH {STAGED_TABLE}, {INTO_STORED_STAR}
SELECT load_id, date_key AS publication_date_id, measure AS active_days, {_LOAD_TIME},
    advert_id, apply_url, company_name, company_sector, job_id, title, status, city
FROM advert_facts"""

NEW_APPLICANT_FACTS = f"""
WITH {STAGED_TABLE}, {INTO_STORED_STAR}
SELECT load_id, date_key AS application_date_id, measure AS age, {_LOAD_TIME},
    company_name, company_sector, job_id, title, city, first_name, last_name
FROM applicant_facts"""

LOAD_DIMS_NULL_SAFE = f"""
WITH {STAGED_TABLE}, {ALL_MEMBERS}, {STAGED_KEYS}
SELECT dim_table, value_1, value_2 FROM staged_keys EXCEPT SELECT dim_table, value_1, value_2 FROM members"""

ASSIGN_SURROGATE_KEYS = """
SELECT dim_applicant_id, first_name, last_name, false AS is_new FROM dim_applicant
UNION ALL
SELECT (SELECT coalesce(max(dim_applicant_id), 0) FROM dim_applicant)
        + row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST),
    first_name, last_name, true
FROM (SELECT DISTINCT applicants_firstname AS first_name, applicants_lastname AS last_name FROM staged_rows)
ANTI JOIN dim_applicant USING (first_name, last_name)"""

LOOKUP_STORED_KEYS = f"""
WITH {CALENDAR}, {ALL_MEMBERS}, known AS (FROM members)
SELECT load_id, c.member_key AS dim_company_id, j.member_key AS dim_job_id, s.member_key AS dim_status_id,
    l.member_key AS dim_location_id, a.member_key AS dim_advert_id, p.member_key AS dim_applicant_id,
    published.date_key AS publication_date_id, applied.date_key AS application_date_id
FROM staged_rows {_MEMBER_JOINS}"""
