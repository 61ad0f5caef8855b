"""Common table expressions for the ``*_sql`` modules, in DuckDB's dialect.

Those modules state each query's result as plainly as possible, with no thought for scale and none of the
library's code, so that the tests can hold the two against each other.
"""

CALENDAR = """
calendar AS (SELECT range + 1 AS date_key, DATE '2009-01-01' + range::INT AS fulldate FROM range(10950))"""

LANDED_FILES = """
landed AS (
    SELECT file_path[9:] AS file_name, body, CASE WHEN json_valid(body) THEN body::JSON END AS content
    FROM bucket_files
    WHERE regexp_full_match(file_path, 'landing/[^/]+')
),
items AS (
    SELECT file_name, unnest(CASE json_type(content) WHEN 'ARRAY' THEN content -> '$[*]' ELSE [content] END) AS item
    FROM landed
    WHERE content IS NOT NULL
)"""

LINE_ITEMS = r"""
items AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS item
    FROM posting_lines
    WHERE NOT regexp_full_match(line_text, '[ \t\r\n]*')
)"""


def is_json_type(value: str, kind: str) -> str:
    """Whether a JSON value is absent, null or of the given kind."""
    return f"coalesce(json_type({value}), 'NULL') IN ('NULL', '{kind}')"


def is_integer(value: str, sql_type: str) -> str:
    """Whether a JSON value is absent, null or an integer within the range of the type."""
    return f"""(coalesce(json_type({value}), 'NULL') = 'NULL'
        OR json_type({value}) IN ('BIGINT', 'UBIGINT') AND try_cast(({value})::VARCHAR AS {sql_type}) IS NOT NULL)"""


# Adds ``fits`` and the parsed ``doc`` to each row of ``items``.
VALIDATED_ITEMS = f"""
checked AS (
    SELECT *,
        coalesce(
            json_type(item) = 'OBJECT'
            AND {is_json_type("item -> '$.adverts'", "OBJECT")}
            AND {is_integer("item -> '$.adverts.activeDays'", "INT")}
            AND {is_integer("item -> '$.adverts.publicationDateTime'", "BIGINT")}
            AND {is_json_type("item -> '$.applicants'", "ARRAY")}
            AND NOT list_contains([
                {is_json_type("one", "OBJECT")}
                AND {is_integer("json_extract(one, '$.age')", "INT")}
                AND {is_integer("json_extract(one, '$.applicationDate')", "BIGINT")}
                FOR one IN json_extract(item, '$.applicants[*]')
            ], false),
            false
        ) AS fits,
        json_transform(CASE WHEN fits THEN item END, '{{
            "id": "VARCHAR", "title": "VARCHAR", "company": "VARCHAR", "sector": "VARCHAR", "city": "VARCHAR",
            "adverts": {{"activeDays": "INT", "applyUrl": "VARCHAR", "id": "VARCHAR",
                        "publicationDateTime": "BIGINT", "status": "VARCHAR"}},
            "applicants": [{{"age": "INT", "applicationDate": "BIGINT",
                            "firstName": "VARCHAR", "lastName": "VARCHAR"}}]
        }}') AS doc
    FROM items
)"""

# Gives ``verdicts``, one per landed file, and the ``documents`` of the sound ones.
FILE_DOCUMENTS = rf"""{LANDED_FILES}, {VALIDATED_ITEMS},
verdicts AS (
    SELECT file_name, body,
        CASE
            WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN content IS NULL THEN 'malformed'
            WHEN file_name IN (SELECT file_name FROM checked WHERE NOT fits) THEN 'misfit'
            ELSE 'ok'
        END AS verdict
    FROM landed
),
documents AS (
    SELECT file_name AS load_id, unnest(doc) FROM checked JOIN verdicts USING (file_name) WHERE verdict = 'ok'
)"""

DOCUMENT_COLUMNS = """id, title, company, sector, city,
    adverts.activeDays AS adverts_activedays, adverts.applyUrl AS adverts_applyurl, adverts.id AS adverts_id,
    adverts.publicationDateTime AS adverts_publicationdatetime, adverts.status AS adverts_status"""

APPLICANT_COLUMNS = """one.age AS applicants_age, one.applicationDate AS applicants_applicationdate,
    one.firstName AS applicants_firstname, one.lastName AS applicants_lastname"""

_FLATTENED = f"""
staged AS (
    SELECT load_id, {DOCUMENT_COLUMNS}, {APPLICANT_COLUMNS}
    FROM (SELECT *, unnest(applicants) AS one FROM documents)
)"""

# Four sources of ``staged`` rows.
STAGED_FILES = f"{FILE_DOCUMENTS}, {_FLATTENED}"
STAGED_LINES = f"""{LINE_ITEMS}, {VALIDATED_ITEMS},
documents AS (SELECT load_id, unnest(doc) FROM checked WHERE fits), {_FLATTENED}"""
STAGED_POSTINGS = f"documents AS (FROM postings), {_FLATTENED}"
STAGED_TABLE = "staged AS (FROM staged_rows)"

ALL_MEMBERS = """
members AS (
    SELECT *, value_1 IS NOT NULL AND (value_2 IS NOT NULL OR dim_table IN ('dim_status', 'dim_location'))
        AS is_complete
    FROM (
        SELECT 'dim_company', dim_company_id, company_name, company_sector, insert_date FROM dim_company
        UNION ALL SELECT 'dim_job', dim_job_id, id, title, insert_date FROM dim_job
        UNION ALL SELECT 'dim_status', dim_status_id, status, NULL, insert_date FROM dim_status
        UNION ALL SELECT 'dim_location', dim_location_id, city, NULL, insert_date FROM dim_location
        UNION ALL SELECT 'dim_advert', dim_advert_id, id, apply_url, insert_date FROM dim_advert
        UNION ALL SELECT 'dim_applicant', dim_applicant_id, first_name, last_name, insert_date FROM dim_applicant
    ) AS stored (dim_table, member_key, value_1, value_2, insert_date)
)"""

STAGED_KEYS = """
staged_keys AS (
    SELECT *, value_1 IS NOT NULL AND (value_2 IS NOT NULL OR dim_table IN ('dim_status', 'dim_location'))
        AS is_complete
    FROM (
        SELECT load_id, 'dim_company', company, sector FROM staged
        UNION ALL SELECT load_id, 'dim_job', id, title FROM staged
        UNION ALL SELECT load_id, 'dim_status', adverts_status, NULL FROM staged
        UNION ALL SELECT load_id, 'dim_location', city, NULL FROM staged
        UNION ALL SELECT load_id, 'dim_advert', adverts_id, adverts_applyurl FROM staged
        UNION ALL SELECT load_id, 'dim_applicant', applicants_firstname, applicants_lastname FROM staged
    ) AS found (load_id, dim_table, value_1, value_2)
)"""

# One row per fact and key column.
FACT_KEYS = """
fact_keys AS (
    SELECT 'fact_job_advert' AS fact_table, load_id, key_column, member_key
    FROM fact_job_advert UNPIVOT INCLUDE NULLS (member_key FOR key_column IN (
        dim_advert_id, dim_company_id, dim_job_id, dim_status_id, dim_location_id, publication_date_id))
    UNION ALL
    SELECT 'fact_job_applicant', load_id, key_column, member_key
    FROM fact_job_applicant UNPIVOT INCLUDE NULLS (member_key FOR key_column IN (
        dim_company_id, dim_job_id, dim_location_id, application_date_id, dim_applicant_id))
)"""

# Each advert's last document, with figures over all of its documents.
LATEST_DELIVERIES = """
last_deliveries AS (
    SELECT *,
        coalesce(len(applicants), 0)::INT AS n_applicants,
        max(coalesce(len(applicants), 0)::INT) OVER advert AS max_applicants,
        count(*) OVER advert AS n_documents,
        min(landed_at) OVER advert AS first_landed_at
    FROM postings
    WHERE adverts.id IS NOT NULL
    WINDOW advert AS (PARTITION BY adverts.id)
    QUALIFY row_number() OVER (advert ORDER BY landed_at DESC, load_id DESC, doc_no DESC) = 1
)"""
