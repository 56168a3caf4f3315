"""DuckDB reference query for the exact feature ranking job."""

from flowprofile.plans.inputs_sql import FEATURE_VALUES_CTE

BEST_SINGLE_SPLITS = f"""
WITH {FEATURE_VALUES_CTE},
counts AS (SELECT feature, filled AS threshold, label, count(*) AS n FROM cells WHERE label IS NOT NULL GROUP BY ALL),
totals AS (SELECT label, count(*) AS total FROM flows WHERE label IS NOT NULL GROUP BY label),
sides AS (
    SELECT feature, threshold, total,
           sum(coalesce(n, 0)) OVER (PARTITION BY feature, label ORDER BY threshold) AS below
    FROM (SELECT DISTINCT feature, threshold, totals.* FROM counts, totals)
    LEFT JOIN counts USING (feature, threshold, label)),
gains AS (
    SELECT feature, threshold, sum(below)::BIGINT AS left_flows,
           1 - sum(pow(total, 2)) / pow(sum(total), 2)
             - (1 - sum(pow(below, 2)) / pow(sum(below), 2)) * sum(below) / sum(total)
             - (1 - sum(pow(total - below, 2)) / pow(sum(total - below), 2)) * sum(total - below) / sum(total) AS gain
    FROM sides GROUP BY feature, threshold HAVING sum(below) < sum(total)),
near_best AS (SELECT * FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY feature) - 1e-12),
best AS (SELECT * FROM near_best QUALIFY threshold = min(threshold) OVER (PARTITION BY feature))
SELECT feature, threshold, coalesce(gain, 0) AS gain, left_flows
FROM flow_columns LEFT JOIN best USING (feature)
WHERE column_type IN ('INTEGER', 'DOUBLE')
"""
