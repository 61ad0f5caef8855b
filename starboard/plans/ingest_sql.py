"""Reference SQL for the queries in ``ingest``."""

from starboard.plans.shared_sql import (
    APPLICANT_COLUMNS,
    VALIDATED_ITEMS,
    DOCUMENT_COLUMNS,
    FILE_DOCUMENTS,
    LANDED_FILES,
    LINE_ITEMS,
    STAGED_FILES,
    STAGED_POSTINGS,
    is_integer,
    is_json_type,
)

LIST_LANDING_FILES = f"""
WITH {LANDED_FILES}
SELECT file_name, strlen(body) AS size_bytes,
    'processed/' || file_name IN (SELECT file_path FROM bucket_files) AS in_history
FROM landed"""

REDELIVERED_FILES = """
SELECT file_path,
    first_value(file_path) OVER (same ORDER BY file_path LIKE 'landing/%', modified_at, file_path) AS original_path,
    strlen(body) AS size_bytes,
    count(*) OVER same AS n_copies
FROM bucket_files
WHERE regexp_full_match(file_path, '(landing|processed)/[^/]+') AND body != ''
WINDOW same AS (PARTITION BY body)
QUALIFY file_path LIKE 'landing/%' AND file_path != original_path"""

SCAN_POSTINGS = f"""
WITH {FILE_DOCUMENTS}
SELECT load_id AS file_name, {DOCUMENT_COLUMNS}, len(applicants)::INT AS n_applicants FROM documents"""

SCAN_POSTING_LINES = f"""
WITH {LINE_ITEMS}, {VALIDATED_ITEMS}
SELECT load_id, line_no, {DOCUMENT_COLUMNS}, len(applicants)::INT AS n_applicants,
    CASE WHEN NOT fits THEN line_text END AS corrupt_record
FROM (SELECT load_id, line_no, line_text, fits, unnest(doc) FROM checked)"""

INFER_POSTING_SCHEMA = f"""
WITH RECURSIVE {LANDED_FILES},
nodes AS (
    SELECT file_name, NULL::VARCHAR AS path, []::VARCHAR[] AS ancestors, item AS node
    FROM items
    WHERE file_name NOT IN (SELECT file_name FROM items WHERE json_type(item) IS DISTINCT FROM 'OBJECT')
    UNION ALL
    SELECT file_name,
        unnest(CASE json_type(node)
            WHEN 'OBJECT' THEN [concat(path || '.', name) FOR name IN json_keys(node)]
            ELSE [path || '[]' FOR place IN range(json_array_length(node)::BIGINT + 1)] END),
        CASE WHEN path IS NULL THEN ancestors ELSE list_append(ancestors, path) END,
        unnest(CASE json_type(node) WHEN 'OBJECT' THEN node -> '$.*' ELSE node -> '$[*]' END)
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
),
typed AS (
    SELECT file_name, path, any_value(ancestors) AS ancestors,
        CASE
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN count(kind) > 0 AND bool_and({is_integer("node", "BIGINT")}) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM (SELECT *, nullif(json_type(node), 'NULL') AS kind FROM nodes WHERE path IS NOT NULL)
    GROUP BY file_name, path
)
SELECT file_name, path AS field_path, inferred_type
FROM typed AS field
WHERE NOT EXISTS (
    FROM typed AS above
    WHERE above.file_name = field.file_name AND above.inferred_type = 'string'
        AND list_contains(field.ancestors, above.path)
)"""

SCHEMA_DRIFT_REPORT = f"""
WITH {LINE_ITEMS},
lines AS (SELECT (load_id, line_no) AS line, load_id, landed_at, item FROM items WHERE json_type(item) = 'OBJECT'),
elements AS (SELECT line, unnest(item -> '$.applicants[*]') AS one FROM lines),
fields AS (
    SELECT line, '' AS prefix, unnest(json_keys(item)) AS name,
        ['id', 'title', 'company', 'sector', 'city', 'adverts', 'applicants'] AS declared FROM lines
    UNION ALL SELECT line, 'adverts.', unnest(json_keys(item, '$.adverts')),
        ['activeDays', 'applyUrl', 'id', 'publicationDateTime', 'status'] FROM lines
    UNION ALL SELECT line, 'applicants[].', unnest(json_keys(one)),
        ['age', 'applicationDate', 'firstName', 'lastName'] FROM elements
),
tests (line, field_path, passed) AS (
    SELECT line, 'adverts', {is_json_type("item -> '$.adverts'", "OBJECT")} FROM lines
    UNION ALL SELECT line, 'adverts.activeDays', {is_integer("item -> '$.adverts.activeDays'", "INT")} FROM lines
    UNION ALL SELECT line, 'adverts.publicationDateTime',
        {is_integer("item -> '$.adverts.publicationDateTime'", "BIGINT")} FROM lines
    UNION ALL SELECT line, 'applicants', {is_json_type("item -> '$.applicants'", "ARRAY")} FROM lines
    UNION ALL SELECT line, 'applicants[]', {is_json_type("one", "OBJECT")} FROM elements
    UNION ALL SELECT line, 'applicants[].age', {is_integer("one -> '$.age'", "INT")} FROM elements
    UNION ALL SELECT line, 'applicants[].applicationDate',
        {is_integer("one -> '$.applicationDate'", "BIGINT")} FROM elements
),
issues AS (
    SELECT line, prefix || name AS field_path, 'unknown' AS issue FROM fields WHERE NOT list_contains(declared, name)
    UNION SELECT line, field_path, 'wrong_type' FROM tests WHERE NOT passed
)
SELECT field_path, issue, count(*) AS n_lines, count(DISTINCT load_id) AS n_loads, min(landed_at) AS first_landed_at
FROM issues JOIN lines USING (line)
GROUP BY ALL"""

QUARANTINE_BAD_FILES = f"""
WITH {FILE_DOCUMENTS}
SELECT file_name, verdict,
    CASE WHEN verdict = 'ok' THEN (SELECT count(*) FROM documents WHERE load_id = file_name) END AS n_documents
FROM verdicts"""

ARCHIVE_PROCESSED_FILES = f"""
WITH {FILE_DOCUMENTS},
moves AS (
    SELECT 'landing/' || file_name AS old, 'processed/' || file_name AS new, body FROM verdicts WHERE verdict = 'ok'
)
SELECT file_path, strlen(body) AS size_bytes, sha256(body) AS sha256, moved
FROM (
    SELECT new AS file_path, body, true AS moved FROM moves
    UNION ALL
    SELECT file_path, body, false
    FROM bucket_files
    WHERE file_path NOT LIKE '%/' AND file_path NOT IN (SELECT old FROM moves UNION SELECT new FROM moves)
)"""

FLATTEN_POSTINGS = f"WITH {STAGED_POSTINGS} SELECT * FROM staged"

FLATTEN_POSTINGS_KEEP_EMPTY = f"""
SELECT load_id, doc_no, applicant_no::INT AS applicant_no, {DOCUMENT_COLUMNS}, {APPLICANT_COLUMNS}
FROM (
    SELECT *, generate_subscripts(applicants, 1) AS applicant_no, unnest(applicants) AS one FROM postings
    UNION ALL SELECT *, 0, NULL FROM postings WHERE coalesce(len(applicants), 0) = 0
)"""

STAGE_LANDING_FILES = f"WITH {STAGED_FILES} SELECT * FROM staged"

STAGE_TO_DATABASE = f"""
WITH {STAGED_POSTINGS}
SELECT load_id, count(*) AS n_rows, count(DISTINCT id) AS n_jobs, sum(applicants_age)::BIGINT AS age_sum,
    sum(strlen(concat(id, title, company, sector, city, adverts_applyurl, adverts_id, adverts_status,
        applicants_firstname, applicants_lastname)))::BIGINT AS text_bytes
FROM staged
GROUP BY load_id"""
