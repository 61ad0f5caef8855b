"""Reference SQL for the queries in ``reports``."""

from starboard.plans.shared_sql import CALENDAR, LATEST_DELIVERIES

_APPLICATIONS = """
applications AS (
    SELECT *, year(fulldate)::INT AS year, month(fulldate)::INT AS month
    FROM (
        SELECT DISTINCT dim_company_id, dim_job_id, dim_location_id, application_date_id, dim_applicant_id, age
        FROM fact_job_applicant
    )
    LEFT JOIN dim_company USING (dim_company_id)
    LEFT JOIN calendar ON date_key = application_date_id
)"""

_ADVERTS = """
adverts AS (
    SELECT *, year(fulldate)::INT AS year
    FROM fact_job_advert LEFT JOIN calendar ON date_key = publication_date_id
    WHERE dim_advert_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dim_advert_id ORDER BY fact_job_advert_id DESC) = 1
)"""

APPLICATIONS_ROLLUP = f"""
WITH {CALENDAR}, {_APPLICATIONS}
SELECT (3 - grouping(company_sector) - grouping(year) - grouping(month))::INT AS depth,
    company_sector, year, month, count(*) AS n_applications,
    count(DISTINCT dim_applicant_id) AS n_applicants, count(DISTINCT dim_job_id) AS n_jobs
FROM applications
GROUP BY ROLLUP (company_sector, year, month)"""

ADVERT_CUBE = f"""
WITH {CALENDAR}, {_ADVERTS}
SELECT grouping(status, city, year)::INT AS rolled_up, status, city, year, count(*) AS n_adverts,
    count(*) FILTER (WHERE active_days BETWEEN 1 AND 365) AS n_timed,
    avg(active_days) FILTER (WHERE active_days BETWEEN 1 AND 365) AS avg_active_days
FROM adverts LEFT JOIN dim_status USING (dim_status_id) LEFT JOIN dim_location USING (dim_location_id)
GROUP BY CUBE (status, city, year)
HAVING count(*) > 0"""

TOP_COMPANIES_PER_CITY = f"""
WITH {CALENDAR}, {_APPLICATIONS}
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, company_name))::INT AS place,
    company_name, count(*) AS n_applications, count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share
FROM applications JOIN dim_location USING (dim_location_id)
WHERE city IS NOT NULL AND company_name IS NOT NULL
GROUP BY city, company_name
QUALIFY place <= 3"""

JOB_RESPONSE = f"""
WITH {CALENDAR},
placed AS (
    SELECT id AS job_id, count(DISTINCT dim_advert_id) AS n_adverts, min(fulldate) AS first_published
    FROM fact_job_advert JOIN dim_job USING (dim_job_id) LEFT JOIN calendar ON date_key = publication_date_id
    GROUP BY id
),
received AS (
    SELECT id AS job_id, count(*) AS n_applications, min(fulldate) AS first_applied
    FROM (
        SELECT DISTINCT id, application_date_id, dim_applicant_id, age
        FROM fact_job_applicant JOIN dim_job USING (dim_job_id)
    )
    LEFT JOIN calendar ON date_key = application_date_id
    GROUP BY id
)
SELECT job_id, coalesce(n_adverts, 0) AS n_adverts, coalesce(n_applications, 0) AS n_applications,
    first_published, first_applied, (first_applied - first_published)::INT AS days_to_first
FROM placed FULL JOIN received USING (job_id)
WHERE job_id IS NOT NULL"""

APPLICANT_AGES_BY_SECTOR = f"""
WITH {CALENDAR}, {_APPLICATIONS}
SELECT company_sector, count(*) AS n_applications, count(years) AS n_aged, avg(years) AS mean_age,
    stddev_pop(years) AS stddev_age, quantile_cont(years, 0.25) AS p25, quantile_cont(years, 0.5) AS p50,
    quantile_cont(years, 0.75) AS p75
FROM (SELECT company_sector, CASE WHEN age BETWEEN 14 AND 99 THEN age::DOUBLE END AS years FROM applications)
GROUP BY company_sector"""

DAILY_OPEN_ADVERTS = f"""
WITH {CALENDAR}, {_ADVERTS},
running AS (
    SELECT company_sector, publication_date_id,
        unnest(range(publication_date_id, least(publication_date_id + active_days, 10951))) AS day
    FROM adverts LEFT JOIN dim_company USING (dim_company_id)
    WHERE fulldate IS NOT NULL AND active_days >= 1
)
SELECT company_sector, fulldate, count(*) AS n_open, count(*) FILTER (WHERE day = publication_date_id) AS n_opened
FROM running JOIN calendar ON date_key = day
GROUP BY ALL"""

WEEKLY_APPLICATION_TREND = f"""
WITH {CALENDAR}, {_APPLICATIONS},
counts AS (
    SELECT company_sector AS sector, date_trunc('week', fulldate)::DATE AS monday, count(*) AS n
    FROM applications
    WHERE fulldate IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT sector AS company_sector,
        unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS))::DATE AS week_start
    FROM counts
    GROUP BY sector
)
SELECT company_sector, week_start, coalesce(n, 0) AS n_applications,
    coalesce(n, 0) - lag(coalesce(n, 0)) OVER by_week AS week_change,
    avg(coalesce(n, 0)) OVER (by_week ROWS 3 PRECEDING) AS mean_4_weeks
FROM weeks LEFT JOIN counts ON sector IS NOT DISTINCT FROM company_sector AND monday = week_start
WINDOW by_week AS (PARTITION BY company_sector ORDER BY week_start)"""

CALENDAR_ACTIVITY = f"""
WITH {CALENDAR}, {_ADVERTS}, {_APPLICATIONS}
SELECT date_key AS dim_date_id, fulldate, (dayofweek(fulldate) + 1)::INT AS day_of_week,
    day(fulldate)::INT AS day_of_month, dayofyear(fulldate)::INT AS day_of_year,
    week(fulldate)::INT AS week_of_year, month(fulldate)::INT AS month, year(fulldate)::INT AS year,
    (SELECT count(*) FROM adverts WHERE date_key = calendar.date_key) AS n_adverts,
    (SELECT count(*) FROM applications WHERE date_key = calendar.date_key) AS n_applications
FROM calendar"""

ATTRIBUTE_APPLICATIONS = """
SELECT fact_job_applicant_id, dim_advert_id, (application_date_id - publication_date_id)::INT AS days_after,
    days_after < active_days AS while_open
FROM fact_job_applicant AS application
LEFT JOIN (FROM fact_job_advert WHERE dim_advert_id IS NOT NULL AND publication_date_id >= 1) AS advert
    ON advert.dim_job_id = application.dim_job_id
    AND publication_date_id <= CASE WHEN application_date_id <= 10950 THEN application_date_id END
QUALIFY row_number() OVER (
    PARTITION BY fact_job_applicant_id ORDER BY publication_date_id DESC, fact_job_advert_id DESC) = 1"""

APPLICANT_COHORTS = f"""
WITH {CALENDAR},
active AS (
    SELECT dim_applicant_id, fulldate,
        date_trunc('month', min(fulldate) OVER (PARTITION BY dim_applicant_id))::DATE AS cohort_month
    FROM fact_job_applicant JOIN calendar ON date_key = application_date_id
    WHERE dim_applicant_id IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT dim_applicant_id) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, fulldate)::INT AS months_later,
    count(DISTINCT dim_applicant_id) AS n_active, cohort_size, n_active / cohort_size AS active_share
FROM active JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size"""

ADVERTS_WITHOUT_APPLICANTS = f"""
WITH {LATEST_DELIVERIES}
SELECT adverts.id AS advert_id, id AS job_id, title, company, adverts.status AS status,
    adverts.activeDays AS active_days, n_documents
FROM last_deliveries
WHERE max_applicants = 0"""
