"""DuckDB reference queries for the mitigation jobs."""

from flowprofile.plans.inputs_sql import (
    ASSIGNMENTS_CTE,
    NUMBERED_FLOWS_CTE,
    VALID_RATINGS_CTE,
    VALID_RESPONSES_CTE,
)

_RULE_NO_EXPR = """CASE
    WHEN profile_key LIKE '%DoS%' AND action IN ('Rate-Limit-IPs', 'Blacklist-IP') THEN 1
    WHEN profile_key LIKE '%Botnet%' THEN 2
    WHEN profile_key LIKE '%ATTACK%' AND action IN ('Isolate-Host', 'Blacklist-IP') THEN 3
    WHEN action = 'Analyze-Payload' THEN 4
    ELSE 5 END"""

_BANDS_CTE = """bands(rule_no, low, high) AS (
    VALUES (1, 0.8::DOUBLE, 1.0::DOUBLE), (2, 0.7, 0.95), (3, 0.7, 0.95), (4, 0.6, 0.8), (5, 0.1, 0.5))"""

_SIGNATURE_KEYS_SQL = "SELECT label || '_P' || profile_id FROM signatures"

LOAD_RATINGS = f"""
WITH {VALID_RATINGS_CTE},
parsed AS (SELECT *, regexp_extract(profile_key, '(?s)^(.*)_P([0-9]{{1,9}})$', ['stem', 'id']) AS parts FROM pairs)
SELECT profile_key, action, CASE WHEN parts.id != '' THEN parts.stem END AS label,
       TRY_CAST(parts.id AS INT) AS profile_id, rating_count, effectiveness
FROM parsed
"""

UPSERT_RATINGS = f"""
WITH {VALID_RATINGS_CTE}
SELECT profile_key, action, rating_id, effectiveness, rated_at FROM valid
QUALIFY row_number() OVER (PARTITION BY profile_key, action ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1
"""

INDEX_RATINGS = f"""
WITH {VALID_RATINGS_CTE},
profiles AS (
    SELECT profile_key, (row_number() OVER (ORDER BY count(*) DESC, profile_key) - 1)::INT AS profile_idx
    FROM valid GROUP BY profile_key),
actions AS (
    SELECT action, (row_number() OVER (ORDER BY count(*) DESC, action) - 1)::INT AS action_idx
    FROM valid GROUP BY action)
SELECT rating_id, profile_idx, action_idx, profile_key, action, effectiveness
FROM valid JOIN profiles USING (profile_key) JOIN actions USING (action)
"""

EFFECTIVENESS_PRIORS = f"""
WITH {_BANDS_CTE},
known AS (SELECT profile_key FROM ratings UNION {_SIGNATURE_KEYS_SQL}),
ruled AS (
    SELECT profile_key, action, {_RULE_NO_EXPR} AS rule_no FROM known, mitigations WHERE profile_key NOT ILIKE '%benign%')
SELECT profile_key, action, rule_no, low, high, (low + high) / 2 AS prior FROM ruled JOIN bands USING (rule_no)
"""

PRIORS_AGAINST_RATINGS = f"""
WITH {VALID_RATINGS_CTE}, {_BANDS_CTE}
SELECT rule_no, action, count(*) AS rating_count, avg(effectiveness) AS mean_effectiveness,
       count(*) FILTER (effectiveness < low) AS below_band,
       count(*) FILTER (effectiveness BETWEEN low AND high) AS in_band,
       count(*) FILTER (effectiveness > high) AS above_band
FROM valid JOIN bands ON rule_no = {_RULE_NO_EXPR}
WHERE profile_key NOT ILIKE '%benign%' GROUP BY ALL
"""

RATINGS_FROM_RESPONSES = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}, {VALID_RESPONSES_CTE}
SELECT profile_key, action, count(*) AS response_count, count(DISTINCT flow_id) AS flow_count,
       avg(effectiveness) AS effectiveness
FROM valid_responses JOIN (SELECT DISTINCT flow_id, label, profile_key FROM assigned) USING (flow_id)
WHERE label NOT ILIKE '%benign%' GROUP BY ALL
"""

RECOMMENDATION_TABLE = f"""
WITH {VALID_RATINGS_CTE},
known AS (SELECT profile_key FROM valid UNION {_SIGNATURE_KEYS_SQL})
SELECT profile_key,
       coalesce(max(action) FILTER (rank = 1), 'N/A') AS action_1,
       coalesce(max(action) FILTER (rank = 2), 'N/A') AS action_2,
       coalesce(max(action) FILTER (rank = 3), 'N/A') AS action_3
FROM known LEFT JOIN ranked USING (profile_key)
WHERE profile_key NOT ILIKE '%benign%' GROUP BY profile_key
"""

TARGET_ACTION_PLAN = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}, {VALID_RATINGS_CTE},
targets AS (
    SELECT dst_ip, sum(count(*)) OVER (PARTITION BY dst_ip)::BIGINT AS attack_flows,
           profile_key, count(*) AS profile_flows
    FROM assigned WHERE dst_ip IS NOT NULL AND label NOT ILIKE '%benign%'
    GROUP BY dst_ip, profile_key
    QUALIFY row_number() OVER (PARTITION BY dst_ip ORDER BY count(*) DESC, profile_key) = 1)
SELECT targets.*, coalesce(action, 'N/A') AS action, effectiveness
FROM targets LEFT JOIN (SELECT * FROM ranked WHERE rank = 1) USING (profile_key)
"""

MITIGATION_IMPACT = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE},
attacks AS (
    SELECT DISTINCT flow_id, profile_key, dst_ip, started_at FROM assigned
    WHERE dst_ip IS NOT NULL AND label NOT ILIKE '%benign%'),
taken AS (
    SELECT DISTINCT response_id, flow_id, action, applied_at FROM responses
    WHERE applied_at IS NOT NULL AND action IN (SELECT action FROM mitigations)),
around AS (
    SELECT own.profile_key, action, response_id,
           count(*) FILTER (other.started_at >= applied_at - INTERVAL 1 HOUR AND other.started_at < applied_at) AS pre,
           count(*) FILTER (other.started_at >= applied_at AND other.started_at < applied_at + INTERVAL 1 HOUR) AS post
    FROM taken JOIN attacks own USING (flow_id)
    LEFT JOIN attacks other
           ON other.profile_key = own.profile_key AND other.dst_ip = own.dst_ip AND other.flow_id != own.flow_id
    GROUP BY ALL)
SELECT profile_key, action, count(*) AS response_count, sum(pre)::BIGINT AS flows_before,
       sum(post)::BIGINT AS flows_after, count(*) FILTER (post > 0) AS recurred
FROM around GROUP BY ALL
"""
