"""Reference SQL for the queries in ``audits``."""

from starboard.plans.shared_sql import ALL_MEMBERS, CALENDAR, FACT_KEYS

_CELLS = """
cells AS (
    FROM (SELECT load_id, COLUMNS(* EXCLUDE (load_id))::VARCHAR FROM staged_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_id))))
)"""

STAGING_PROFILE = f"""
WITH {_CELLS},
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
    count(*) FILTER (WHERE value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
    max(strlen(value))::INT AS max_bytes, top_value, top_count
FROM cells LEFT JOIN commonest USING (column_name)
GROUP BY ALL"""

LENGTH_VIOLATIONS = f"""
WITH {_CELLS}
SELECT load_id, column_name, value AS bad_value,
    CASE column_name
        WHEN 'id' THEN 36 WHEN 'adverts_id' THEN 36 WHEN 'adverts_status' THEN 8 WHEN 'adverts_applyurl' THEN 2500
        ELSE 255
    END AS limit_bytes,
    strlen(value)::INT AS n_bytes, count(*) AS n_rows
FROM cells
WHERE n_bytes > limit_bytes
GROUP BY ALL"""

CALENDAR_MISSES = """
SELECT load_id, column_name,
    CASE
        WHEN moment IS NULL THEN 'missing'
        WHEN moment // 1000 BETWEEN 1230768000 AND 2176847999 THEN 'milliseconds'
        WHEN moment < 1230768000 THEN 'before'
        ELSE 'after'
    END AS reason,
    count(*) AS n_rows, min(moment) AS min_epoch, max(moment) AS max_epoch,
    CASE WHEN min(moment) >= epoch(DATE '1900-01-01') AND min(moment) < epoch(DATE '2200-01-01')
        THEN (TIMESTAMP '1970-01-01' + to_seconds(min(moment)))::DATE END AS first_day
FROM staged_rows
UNPIVOT INCLUDE NULLS (moment FOR column_name IN (adverts_publicationdatetime, applicants_applicationdate))
WHERE moment IS NULL OR moment NOT BETWEEN 1230768000 AND 2176847999
GROUP BY load_id, column_name, reason"""

DUPLICATE_NATURAL_KEYS = f"""
WITH {ALL_MEMBERS}
SELECT dim_table, value_1, value_2, count(*) AS n_rows, min(member_key) AS lowest_key,
    max(member_key) AS highest_key, is_complete
FROM members
GROUP BY ALL
HAVING count(*) > 1"""

SURROGATE_KEY_AUDIT = f"""
WITH {ALL_MEMBERS},
keys (table_name, key) AS (
    SELECT dim_table, member_key FROM members
    UNION ALL SELECT 'fact_job_advert', fact_job_advert_id FROM fact_job_advert
    UNION ALL SELECT 'fact_job_applicant', fact_job_applicant_id FROM fact_job_applicant
)
SELECT table_name, count(*) AS n_rows, count(DISTINCT key) AS n_distinct, min(key) AS lowest_key,
    max(key) AS highest_key, count(*) FILTER (WHERE gap > 0) AS n_gaps, greatest(max(gap), 0) AS widest_gap
FROM (SELECT *, key - lag(key) OVER (PARTITION BY table_name ORDER BY key) - 1 AS gap FROM keys)
GROUP BY table_name"""

UNRESOLVED_KEYS = f"""
WITH {ALL_MEMBERS}, {CALENDAR}, {FACT_KEYS},
valid (key_column, member_key, found) AS (
    SELECT dim_table || '_id', member_key, true FROM members
    UNION ALL SELECT unnest(['publication_date_id', 'application_date_id']), date_key, true FROM calendar
)
SELECT fact_table, key_column, count(*) AS n_rows, count(*) - count(member_key) AS n_null,
    count(member_key) - count(found) AS n_dangling,
    count(DISTINCT load_id) FILTER (WHERE found IS NULL) AS n_loads_affected
FROM fact_keys LEFT JOIN valid USING (key_column, member_key)
GROUP BY ALL"""

UNUSED_DIM_MEMBERS = f"""
WITH {ALL_MEMBERS}, {FACT_KEYS}
SELECT dim_table, member_key, insert_date, is_complete
FROM members
WHERE NOT EXISTS (FROM fact_keys WHERE key_column = dim_table || '_id' AND member_key = members.member_key)"""

LOAD_RECONCILIATION = """
WITH adverts AS (SELECT load_id, dim_company_id, dim_job_id, dim_location_id FROM fact_job_advert),
applicants AS (SELECT load_id, dim_company_id, dim_job_id, dim_location_id FROM fact_job_applicant),
one_sided AS ((FROM adverts EXCEPT FROM applicants) UNION ALL (FROM applicants EXCEPT FROM adverts)),
totals AS (
    SELECT name AS load_id,
        (SELECT count(*) FROM fact_job_advert WHERE load_id = name) AS advert_rows,
        (SELECT count(*) FROM fact_job_applicant WHERE load_id = name) AS applicant_rows,
        (SELECT count(DISTINCT insert_date) FROM fact_job_advert WHERE load_id = name) AS advert_runs,
        (SELECT count(DISTINCT insert_date) FROM fact_job_applicant WHERE load_id = name) AS applicant_runs,
        (SELECT count(*) FROM one_sided WHERE load_id = name) AS n_one_sided
    FROM (SELECT load_id AS name FROM adverts UNION SELECT load_id FROM applicants)
)
SELECT *,
    CASE
        WHEN advert_rows = 0 OR applicant_rows = 0 THEN 'unfinished'
        WHEN advert_runs > 1 OR applicant_runs > 1 THEN 'repeated'
        ELSE 'ok'
    END AS verdict
FROM totals"""
