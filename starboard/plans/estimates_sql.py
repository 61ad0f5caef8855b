"""Reference SQL for the exact values that ``estimates`` approximates."""

from starboard.plans.shared_sql import CALENDAR, STAGED_KEYS, STAGED_TABLE

EXACT_APPLICANT_REACH = f"""
WITH {CALENDAR}
SELECT 2 - grouping(company_sector) - grouping(year(fulldate)) AS depth, company_sector, year(fulldate) AS year,
    count(*) AS n_facts, count(DISTINCT dim_applicant_id) AS n_applicants
FROM fact_job_applicant JOIN calendar ON date_key = application_date_id LEFT JOIN dim_company USING (dim_company_id)
WHERE dim_applicant_id IS NOT NULL
GROUP BY ROLLUP (company_sector, year(fulldate))"""

SORTED_APPLY_DELAYS = """
SELECT sector, list_sort(list(applicants_applicationdate - adverts_publicationdatetime)) AS delays
FROM staged_rows
WHERE adverts_publicationdatetime BETWEEN 1230768000 AND 2176847999
    AND applicants_applicationdate BETWEEN 1230768000 AND 2176847999
GROUP BY sector"""

EXACT_HOT_KEYS = f"""
WITH {STAGED_TABLE}, {STAGED_KEYS}
SELECT dim_table, value_1, value_2, count(*) AS approx_rows, (SELECT count(*) FROM staged) AS total_rows
FROM staged_keys
WHERE is_complete
GROUP BY dim_table, value_1, value_2
HAVING 100 * count(*) >= (SELECT count(*) FROM staged)"""
