"""Reference SQL for the queries in ``networks``."""

# Connected components over ``nodes (node)`` and ``uses (node, shared)``, labelled by the minimum reachable node.
_GROUPS = """
links AS (SELECT DISTINCT one.node, other.node AS neighbour FROM uses AS one JOIN uses AS other USING (shared)),
reached (node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT reached.node, neighbour FROM reached JOIN links ON links.node = other
),
groups AS (SELECT node, min(other) AS least_node FROM reached GROUP BY node)"""

COMPANY_IDENTITY_GROUPS = f"""
WITH RECURSIVE
nodes AS (SELECT DISTINCT company AS node FROM staged_rows WHERE trim(company, ' ') != ''),
uses AS (
    SELECT node, 'name ' || lower(regexp_replace(trim(node, ' '), ' +', ' ', 'g')) AS shared FROM nodes
    UNION SELECT node, 'job ' || id FROM nodes JOIN staged_rows ON company = node WHERE id != ''
), {_GROUPS}
SELECT node AS company, least_node AS group_name, count(*) OVER (PARTITION BY least_node) AS group_size
FROM groups"""

JOB_REPOST_GROUPS = f"""
WITH RECURSIVE
nodes AS (SELECT DISTINCT id AS node FROM dim_job WHERE id IS NOT NULL),
uses AS (
    SELECT DISTINCT dim_job.id AS node, apply_url AS shared
    FROM fact_job_advert JOIN dim_job USING (dim_job_id) JOIN dim_advert USING (dim_advert_id)
    WHERE dim_job.id IS NOT NULL AND apply_url != ''
), {_GROUPS}
SELECT node AS job_id, least_node AS group_id, count(*) OVER (PARTITION BY least_node) AS group_size FROM groups"""

_NEXT_SCORES = """
scores_{next} AS MATERIALIZED (
    SELECT node, 0.15 / n_nodes + 0.85 * (
        (SELECT coalesce(sum(score * share), 0) FROM edges JOIN scores_{last} ON node = source
            WHERE target = nodes.node)
        + (SELECT coalesce(sum(score), 0) FROM scores_{last} ANTI JOIN edges ON node = source) / n_nodes
    ) AS score
    FROM nodes
)"""

COMPANY_FLOW_RANK = f"""
WITH visits AS (
    SELECT DISTINCT dim_applicant_id, application_date_id, dim_company_id
    FROM fact_job_applicant
    WHERE dim_applicant_id IS NOT NULL AND dim_company_id IS NOT NULL AND application_date_id BETWEEN 1 AND 10950
),
nodes AS (SELECT dim_company_id AS node, count(*) OVER () AS n_nodes FROM visits GROUP BY dim_company_id),
edges AS MATERIALIZED (
    SELECT source, target, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (
        SELECT dim_company_id AS source, lead(dim_company_id) OVER (
            PARTITION BY dim_applicant_id ORDER BY application_date_id, dim_company_id) AS target
        FROM visits
    )
    WHERE source != target
    GROUP BY source, target
),
scores_0 AS (SELECT node, 1 / n_nodes AS score FROM nodes),
{",".join(_NEXT_SCORES.format(last=iteration, next=iteration + 1) for iteration in range(10))}
SELECT node AS dim_company_id, (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE target = node) AS inflow,
    score
FROM scores_10"""
