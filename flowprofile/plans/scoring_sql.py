"""DuckDB reference queries for the scoring jobs."""

from flowprofile.plans.inputs_sql import (
    ASSIGNMENTS_CTE,
    FEATURE_VALUES_CTE,
    NUMBERED_FLOWS_CTE,
    render_per_feature,
    squared_distance,
)

_FINGERPRINTS_CTE = f"""fingerprints AS (
    SELECT label, profile_id, count(*) AS flow_count,
           count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share, {render_per_feature("avg({f}) AS {f}")}
    FROM assigned GROUP BY label, profile_id)"""

ASSIGN_PROFILES = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}
SELECT n.flow_id, n.label, profile_id, profile_key, distance FROM numbered n LEFT JOIN assigned USING (row_id)
"""

PROFILE_FINGERPRINTS = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}, {_FINGERPRINTS_CTE}
SELECT * FROM fingerprints ORDER BY label, profile_id
"""

PROFILE_CONTRAST = f"""
WITH {FEATURE_VALUES_CTE}, {ASSIGNMENTS_CTE},
overall AS (
    SELECT feature, stddev_samp(filled) AS deviation, avg(filled) FILTER (label ILIKE '%benign%') AS benign_mean
    FROM cells GROUP BY feature HAVING min(filled) < max(filled) AND benign_mean IS NOT NULL),
contrasts AS (
    SELECT label, profile_id, feature, avg(filled) AS profile_mean, benign_mean,
           (profile_mean - benign_mean) / deviation AS contrast
    FROM assigned JOIN cells USING (row_id, label) JOIN overall USING (feature)
    WHERE label NOT ILIKE '%benign%'
    GROUP BY label, profile_id, feature, benign_mean, deviation)
SELECT label, profile_id,
       row_number() OVER (PARTITION BY label, profile_id ORDER BY round(abs(contrast), 9) DESC, feature)::INT AS rank,
       feature, profile_mean, benign_mean, contrast
FROM contrasts QUALIFY rank <= 3
"""

PROFILE_EXEMPLARS = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}
SELECT label, profile_id,
       row_number() OVER (PARTITION BY label, profile_id ORDER BY round(distance, 6), flow_id)::INT AS rank,
       flow_id, distance, src_ip, dst_ip, payload_hint
FROM (SELECT DISTINCT ON (flow_id) * FROM assigned)
QUALIFY rank <= 5
"""

PROFILE_OUTLIERS = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE},
cutoffs AS (
    SELECT label, profile_id, avg(distance) + 3 * stddev_samp(distance) AS cutoff
    FROM assigned GROUP BY ALL HAVING min(distance) < max(distance))
SELECT DISTINCT flow_id, label, profile_id, distance, cutoff
FROM assigned JOIN cutoffs USING (label, profile_id) WHERE distance > cutoff
"""

TRIAGE_UNKNOWN_FLOWS = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE},
unprofiled AS (SELECT DISTINCT ON (flow_id) * FROM points ANTI JOIN signatures USING (label)),
per_label AS (
    SELECT flow_id, s.label, s.profile_id, sqrt({squared_distance("u", "s")}) AS distance
    FROM unprofiled u, signatures s, scales
    QUALIFY row_number() OVER (PARTITION BY flow_id, s.label ORDER BY distance, s.profile_id) = 1),
placed AS (SELECT *, row_number() OVER (PARTITION BY flow_id ORDER BY distance, label) AS place FROM per_label)
SELECT u.flow_id, u.label, a.label AS suggested_label, a.profile_id, a.distance,
       b.label AS runner_up_label, b.distance AS runner_up_distance
FROM unprofiled u
LEFT JOIN placed a ON a.flow_id = u.flow_id AND a.place = 1
LEFT JOIN placed b ON b.flow_id = u.flow_id AND b.place = 2
"""

SUSPECT_LABELS = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE},
rivals AS (
    SELECT a.flow_id, a.label, a.profile_id, a.distance, s.label AS likely_label,
           s.profile_id AS likely_profile_id, sqrt({squared_distance("a", "s")}) AS likely_distance
    FROM assigned a JOIN signatures s ON a.label != s.label, scales
    QUALIFY row_number() OVER (PARTITION BY a.flow_id ORDER BY likely_distance, s.label, s.profile_id) = 1)
SELECT * FROM rivals WHERE distance > 1 AND distance > 5 * likely_distance
"""

SIMILAR_PROFILES = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}, {_FINGERPRINTS_CTE},
attacks AS (SELECT * FROM fingerprints WHERE label NOT ILIKE '%benign%'),
gaps AS (
    SELECT a.label, a.profile_id, b.label AS similar_label, b.profile_id AS similar_profile_id,
           sqrt({squared_distance("a", "b")}) AS distance
    FROM attacks a JOIN attacks b ON a.label != b.label, scales)
SELECT label, profile_id,
       row_number() OVER (
           PARTITION BY label, profile_id ORDER BY distance, similar_label, similar_profile_id)::INT AS rank,
       similar_label, similar_profile_id, distance
FROM gaps QUALIFY rank <= 3
"""

DAILY_PROFILE_DRIFT = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE},
daily AS (
    SELECT label, profile_id, started_at::DATE AS flow_day, count(*) AS flow_count, {render_per_feature("avg({f}) AS {f}")}
    FROM assigned WHERE started_at IS NOT NULL GROUP BY ALL),
days AS (SELECT *, flow_count / sum(flow_count) OVER (PARTITION BY label, flow_day) AS label_share FROM daily)
SELECT d.label, d.profile_id, flow_day, flow_count, label_share,
       (SELECT sum(CASE WHEN b.profile_id = d.profile_id THEN b.label_share ELSE 0 END)
        FROM days b WHERE b.label = d.label AND b.flow_day = d.flow_day - 1) AS previous_share,
       sqrt({squared_distance("d", "s")}) AS drift
FROM days d JOIN signatures s USING (label, profile_id), scales
"""

WRITE_RESULTS = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}, {_FINGERPRINTS_CTE},
stored AS (
    SELECT 'assignments' AS dataset, label, profile_id, flow_duration FROM assigned
    UNION ALL SELECT 'fingerprints', label, profile_id, flow_duration FROM fingerprints)
SELECT dataset, label, count(*) AS stored_rows, count(DISTINCT profile_id)::INT AS profiles,
       avg(flow_duration) AS mean_duration
FROM stored GROUP BY ALL
"""
