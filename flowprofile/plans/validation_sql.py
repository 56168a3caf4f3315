"""DuckDB reference SQL for the exact validation job."""

from flowprofile.plans.inputs_sql import (
    ASSIGNMENTS_CTE,
    NUMBERED_FLOWS_CTE,
    squared_distance,
)

# Computes the silhouette from all pairwise distances within each label, so it is only suitable for small tables.
PROFILE_SILHOUETTE = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE},
to_profiles AS (
    SELECT a.row_id, a.profile_id = b.profile_id AS own, b.profile_id, avg({squared_distance("a", "b")}) AS gap
    FROM assigned a JOIN assigned b ON a.label = b.label AND a.row_id != b.row_id, scales
    GROUP BY ALL),
gaps AS (SELECT row_id, min(gap) FILTER (own) AS a, min(gap) FILTER (NOT own) AS b FROM to_profiles GROUP BY row_id)
SELECT label, profile_id, count(*) AS flow_count, sum(pow(distance, 2)) AS cost,
       avg(CASE WHEN b IS NOT NULL THEN coalesce((b - a) / greatest(a, b), 0) END) AS silhouette
FROM assigned LEFT JOIN gaps USING (row_id) GROUP BY ALL
"""
