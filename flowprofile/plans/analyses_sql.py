"""DuckDB reference queries for the analysis jobs that can be expressed in SQL."""

from flowprofile.plans.inputs_sql import CAPTURES_CTE

SKIPPED_LABELS = f"""
WITH {CAPTURES_CTE},
runs AS (SELECT file_id FROM headers WHERE status = 'ok' UNION ALL SELECT NULL),
run_lines AS (SELECT file_id, label FROM captured UNION ALL SELECT NULL, label FROM captured),
counted AS (
    SELECT runs.file_id, presets.label, count(*) FILTER (l.label = presets.label) AS flow_count,
           count(l.present) AS run_flows
    FROM runs CROSS JOIN (VALUES ('ATTACK'), ('BENIGN')) presets(label)
    LEFT JOIN (SELECT *, true AS present FROM run_lines) l ON l.file_id IS NOT DISTINCT FROM runs.file_id
    GROUP BY ALL)
SELECT *, flow_count < 3 AS skipped, max(flow_count) OVER (PARTITION BY file_id) < 3 AS no_report FROM counted
"""
