"""Reference SQL for the final results of ``streams``, which are independent of micro-batch boundaries."""

from starboard.plans.loads_sql import INTO_EMPTY_STAR, INTO_STORED_STAR
from starboard.plans.shared_sql import (
    VALIDATED_ITEMS,
    LATEST_DELIVERIES,
    LINE_ITEMS,
    STAGED_FILES,
    STAGED_POSTINGS,
)

STAR_LOAD_STREAM = f"""
WITH {STAGED_FILES}, {INTO_STORED_STAR}
SELECT file_name, CASE verdict WHEN 'ok' THEN 'processed' ELSE 'landing' END AS folder,
    (SELECT count(*) FROM advert_facts WHERE load_id = file_name) AS n_advert_facts,
    (SELECT count(*) FROM applicant_facts WHERE load_id = file_name) AS n_applicant_facts
FROM verdicts"""

STREAM_FACTS_RESTART = f"""
WITH {STAGED_POSTINGS}, {INTO_EMPTY_STAR}
SELECT load_id, company_name, company_sector, job_id, title, city, first_name, last_name, fulldate, measure AS age
FROM applicant_facts"""

# Dimension members inserted by the stream. Surrogate keys are omitted because their values are arbitrary.
STREAMED_APPLICANT_NAMES = """
SELECT applicants_firstname AS first_name, applicants_lastname AS last_name FROM staged_rows
EXCEPT SELECT first_name, last_name FROM dim_applicant"""

STREAM_STAGE_LINES = f"""
WITH {LINE_ITEMS}, {VALIDATED_ITEMS}
SELECT load_id, coalesce(sum(len(doc.applicants)), 0)::BIGINT AS n_staged,
    count(*) FILTER (WHERE fits) AS n_staged_lines, count(*) FILTER (WHERE NOT fits) AS n_corrupt,
    sum(list_sum([one.age FOR one IN doc.applicants]))::BIGINT AS age_sum
FROM checked
WHERE NOT fits OR len(doc.applicants) > 0
GROUP BY load_id"""

STREAM_DAILY_APPLICATIONS = """
SELECT sector, (TIMESTAMP '1970-01-01' + to_seconds(one.applicationDate))::DATE AS fulldate, count(*) AS n_events,
    count(*) FILTER (WHERE epoch_us(landed_at) > (one.applicationDate + 30 * 86400) * 1000000) AS n_late
FROM (SELECT *, unnest(applicants) AS one FROM postings)
WHERE one.applicationDate BETWEEN 1230768000 AND 2176847999
GROUP BY ALL"""

STREAM_DISTINCT_APPLICATIONS = """
SELECT DISTINCT id AS job_id, one.firstName AS first_name, one.lastName AS last_name,
    one.applicationDate AS application_epoch, one.age AS age
FROM (SELECT *, unnest(applicants) AS one FROM postings)
WHERE one IS NOT NULL"""

STREAM_ADVERT_STATE = f"""
WITH {LATEST_DELIVERIES}
SELECT adverts.id AS advert_id, adverts.status AS status, n_applicants, max_applicants, n_documents,
    first_landed_at, landed_at AS last_landed_at
FROM last_deliveries"""
