"""Plain SQL equivalents of the ``upkeep`` job results."""

from starboard.plans.shared_sql import (
    ALL_MEMBERS,
    CALENDAR,
    FACT_KEYS,
    LATEST_DELIVERIES,
)

MERGE_DUPLICATE_MEMBERS = f"""
WITH {ALL_MEMBERS}, {FACT_KEYS},
merges AS (
    SELECT dim_table, member_key AS removed_key,
        min(member_key) OVER (PARTITION BY dim_table, value_1, value_2) AS kept_key
    FROM members
    QUALIFY removed_key != kept_key
)
SELECT *,
    (SELECT count(*) FROM fact_keys WHERE key_column = dim_table || '_id' AND member_key = removed_key)
        AS facts_repointed
FROM merges"""

DEDUPE_RELOADED_FACTS = """
SELECT * FROM (
    SELECT 'fact_job_advert' AS fact_table, fact_job_advert_id AS removed_id,
        min(fact_job_advert_id) OVER (PARTITION BY load_id, dim_advert_id, dim_company_id, dim_job_id,
            dim_status_id, dim_location_id, publication_date_id, active_days) AS kept_id,
        load_id
    FROM fact_job_advert
    UNION ALL
    SELECT 'fact_job_applicant', fact_job_applicant_id,
        min(fact_job_applicant_id) OVER (PARTITION BY load_id, dim_company_id, dim_job_id, dim_location_id,
            application_date_id, dim_applicant_id, age),
        load_id
    FROM fact_job_applicant
)
WHERE removed_id != kept_id"""

ROLL_BACK_UNFINISHED_LOADS = """
SELECT 'fact_job_advert' AS fact_table, load_id, count(*) AS rows_removed
FROM fact_job_advert ANTI JOIN fact_job_applicant USING (load_id)
GROUP BY load_id
UNION ALL
SELECT 'fact_job_applicant', load_id, count(*)
FROM fact_job_applicant ANTI JOIN fact_job_advert USING (load_id)
GROUP BY load_id"""

FILL_DANGLING_KEYS = f"""
WITH {ALL_MEMBERS}, {FACT_KEYS}
SELECT dim_table, member_key, count(*) AS n_facts
FROM (SELECT key_column[:-4] AS dim_table, member_key FROM fact_keys WHERE key_column LIKE 'dim%')
ANTI JOIN members USING (dim_table, member_key)
WHERE member_key IS NOT NULL
GROUP BY ALL"""

JOB_TITLE_HISTORY = """
WITH starts AS (
    FROM dim_job
    WHERE id IS NOT NULL AND title IS NOT NULL
    QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY id ORDER BY insert_date, dim_job_id)
)
SELECT id AS job_id, (row_number() OVER job)::INT AS version_no, title, dim_job_id, insert_date AS valid_from,
    lead(insert_date) OVER job AS valid_to, lead(insert_date) OVER job IS NULL AS is_current
FROM starts
WINDOW job AS (PARTITION BY id ORDER BY insert_date, dim_job_id)"""

ADVERT_CHANGES = """
WITH fields AS (
    FROM (
        SELECT load_id, doc_no, landed_at, adverts.id AS advert_id, title, company, sector, city,
            adverts.activeDays::VARCHAR AS activeDays, adverts.applyUrl AS applyUrl, adverts.status AS status
        FROM postings
        WHERE adverts.id IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (title, company, sector, city, activeDays, applyUrl, status))
)
SELECT load_id, doc_no, field_name, advert_id, landed_at, lag(new_value) OVER field AS old_value, new_value
FROM fields
WINDOW field AS (PARTITION BY advert_id, field_name ORDER BY landed_at, load_id, doc_no)
QUALIFY row_number() OVER field > 1 AND old_value IS DISTINCT FROM new_value"""

UPSERT_CURRENT_ADVERTS = f"""
WITH {LATEST_DELIVERIES},
target AS (
    SELECT id AS advert_id, {{apply_url: apply_url, status: status, active_days: active_days}} AS old
    FROM fact_job_advert JOIN dim_advert USING (dim_advert_id) LEFT JOIN dim_status USING (dim_status_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fact_job_advert_id DESC) = 1
),
source AS (
    SELECT adverts.id AS advert_id,
        {{apply_url: adverts.applyUrl, status: adverts.status, active_days: adverts.activeDays}} AS new
    FROM last_deliveries
)
SELECT advert_id, unnest(coalesce(new, old)),
    CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'kept'
        WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM target FULL JOIN source USING (advert_id)"""

REFRESH_DAILY_SUMMARY = """
SELECT dim_company_id, application_date_id, count(*) AS n_facts, count(age) AS n_aged,
    sum(age)::BIGINT AS age_sum, max(insert_date) AS last_insert_date,
    CASE
        WHEN max(insert_date) < TIMESTAMP '2023-01-01' THEN 'kept'
        WHEN min(insert_date) >= TIMESTAMP '2023-01-01' THEN 'inserted'
        ELSE 'updated'
    END AS outcome
FROM fact_job_applicant
GROUP BY dim_company_id, application_date_id"""

EXPORT_APPLICATIONS = f"""
WITH {CALENDAR}
SELECT fact_job_applicant_id, load_id, company_name, company_sector, id AS job_id, title, city, first_name,
    last_name, age, fulldate, year(fulldate)::INT AS year, month(fulldate)::INT AS month
FROM fact_job_applicant
LEFT JOIN dim_company USING (dim_company_id)
LEFT JOIN dim_job USING (dim_job_id)
LEFT JOIN dim_location USING (dim_location_id)
LEFT JOIN dim_applicant USING (dim_applicant_id)
LEFT JOIN calendar ON date_key = application_date_id"""

EXPIRE_APPLICANT_DATA = """
SELECT dim_applicant_id, greatest(max(member.insert_date), max(fact.insert_date)) AS last_loaded_at,
    count(fact_job_applicant_id) AS facts_cleared, count(age) AS ages_cleared
FROM dim_applicant AS member LEFT JOIN fact_job_applicant AS fact USING (dim_applicant_id)
GROUP BY dim_applicant_id
HAVING last_loaded_at < '2022-01-01'"""

EXTEND_CALENDAR = f"""
WITH {CALENDAR},
days AS (
    FROM calendar
    UNION ALL
    SELECT 10950 + row_number() OVER (ORDER BY range), range::DATE
    FROM range(DATE '2000-01-01', DATE '2050-01-01', INTERVAL 1 DAY)
    WHERE range::DATE NOT IN (SELECT fulldate FROM calendar)
),
times AS (
    SELECT load_id, 'adverts_publicationdatetime' AS column_name, adverts_publicationdatetime AS secs FROM staged_rows
    UNION ALL SELECT load_id, 'applicants_applicationdate', applicants_applicationdate FROM staged_rows
)
SELECT load_id, column_name, date_key AS dim_date_id, count(*) AS n_rows, fulldate,
    (dayofweek(fulldate) + 1)::INT AS day_of_week, day(fulldate)::INT AS day_of_month,
    dayofyear(fulldate)::INT AS day_of_year, week(fulldate)::INT AS week_of_year,
    month(fulldate)::INT AS month, year(fulldate)::INT AS year
FROM times LEFT JOIN days ON floor(secs / 86400) = fulldate - DATE '1970-01-01'
GROUP BY load_id, column_name, date_key, fulldate"""

STAR_TO_DATABASE = f"""
WITH {ALL_MEMBERS}, {CALENDAR},
offered (table_name, row_key, is_early, n_bytes, fits) AS (
    SELECT dim_table, member_key, insert_date < '2023-01-01', strlen(concat(value_1, value_2)),
        strlen(concat(value_1))
            <= CASE dim_table WHEN 'dim_job' THEN 36 WHEN 'dim_advert' THEN 36 WHEN 'dim_status' THEN 8 ELSE 255 END
        AND strlen(concat(value_2)) <= CASE dim_table WHEN 'dim_advert' THEN 2500 ELSE 255 END
    FROM members
    UNION ALL SELECT 'dim_date', date_key, true, 0, true FROM calendar
    UNION ALL SELECT 'fact_job_advert', fact_job_advert_id, insert_date < '2023-01-01', strlen(load_id), true
    FROM fact_job_advert
    UNION ALL SELECT 'fact_job_applicant', fact_job_applicant_id, insert_date < '2023-01-01', strlen(load_id), true
    FROM fact_job_applicant
)
SELECT table_name, count(*) FILTER (fits AND is_early) AS rows_first,
    count(*) FILTER (fits AND NOT is_early) AS rows_second, count(*) FILTER (NOT fits) AS n_rejected,
    count(*) FILTER (fits) AS n_rows, coalesce(max(row_key) FILTER (fits), 0) AS highest_key,
    coalesce(sum(n_bytes) FILTER (fits), 0)::BIGINT AS text_bytes
FROM offered
GROUP BY table_name"""
