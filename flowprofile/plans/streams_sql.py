"""DuckDB reference queries for the streaming jobs' final results, computed as a single batch over their inputs."""

from flowprofile.plans.inputs_sql import (
    ASSIGNMENTS_CTE,
    CAPTURES_CTE,
    NUMBERED_FLOWS_CTE,
    VALID_RATINGS_CTE,
    VALID_RESPONSES_CTE,
)

STREAM_CAPTURE_INGEST = f"""
WITH {CAPTURES_CTE}
SELECT label, count(*) AS flow_count, count(DISTINCT file_id) AS files,
       avg(coalesce(flow_duration, 0)) AS flow_duration,
       avg(coalesce(destination_port, 0)) AS destination_port,
       avg(coalesce(total_fwd_packets, 0)) AS total_fwd_packets
FROM captured GROUP BY label
"""

STREAM_LABEL_COUNTS = """
SELECT date_trunc('hour', started_at) AS hour_start, label, count(DISTINCT flow_id) AS flow_count,
       count(DISTINCT flow_id) FILTER (received_at > started_at + INTERVAL 1 HOUR) AS late_flows
FROM flows WHERE started_at IS NOT NULL GROUP BY ALL
"""

STREAM_ASSIGN_PROFILES = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}
SELECT DISTINCT n.flow_id, n.received_at, n.label, profile_id, distance
FROM numbered n LEFT JOIN assigned USING (row_id)
"""

STREAM_FINGERPRINTS = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}
SELECT sensor_id, label, profile_id, count(*) AS flow_count, avg(flow_duration) AS flow_duration,
       avg(destination_port) AS destination_port, avg(total_fwd_packets) AS total_fwd_packets,
       max(started_at) AS last_seen
FROM assigned GROUP BY sensor_id, label, profile_id
"""

STREAM_MITIGATION_ALERTS = f"""
WITH {NUMBERED_FLOWS_CTE}, {ASSIGNMENTS_CTE}, {VALID_RATINGS_CTE}
SELECT dst_ip, profile_key, date_trunc('hour', started_at) AS hour_start,
       count(DISTINCT flow_id) AS flow_count, coalesce(action, 'N/A') AS action
FROM assigned LEFT JOIN (SELECT * FROM ranked WHERE rank = 1) USING (profile_key)
WHERE dst_ip IS NOT NULL AND started_at IS NOT NULL AND label NOT ILIKE '%benign%'
GROUP BY ALL
"""

STREAM_RESPONSE_OUTCOMES = f"""
WITH {VALID_RESPONSES_CTE}
SELECT label, action, count(*) AS response_count, avg(effectiveness) AS effectiveness,
       avg((epoch_us(applied_at) - epoch_us(started_at)) / 1e6) AS mean_delay
FROM valid_responses JOIN (SELECT DISTINCT flow_id, label, started_at FROM flows) USING (flow_id)
WHERE label NOT ILIKE '%benign%' AND applied_at BETWEEN started_at AND started_at + INTERVAL 60 MINUTE
GROUP BY label, action
"""

STREAM_TOP_ACTIONS = f"""
WITH {VALID_RATINGS_CTE}
SELECT profile_key, rank, action, effectiveness, rating_count
FROM ranked WHERE rank <= 3 AND profile_key NOT ILIKE '%benign%'
"""
