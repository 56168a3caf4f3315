"""DuckDB reference queries for the selection jobs."""

LABEL_COUNTS = """
SELECT label, count(*) AS flow_count, count(*) / sum(count(*)) OVER () AS share,
       CASE WHEN label IS NOT NULL
            THEN row_number() OVER (ORDER BY label IS NULL, count(*) DESC, label) - 1 END::INT AS label_idx,
       label IS NOT NULL AND count(*) >= 3 AS can_profile
FROM flows GROUP BY label
"""

TOP_ATTACK_LABELS = """
WITH frequent AS (
    SELECT label, count(*) AS flow_count FROM flows WHERE label IS NOT NULL
    GROUP BY label ORDER BY flow_count DESC, label LIMIT 7)
SELECT row_number() OVER (ORDER BY flow_count DESC, label)::INT AS rank, label, flow_count
FROM frequent WHERE lower(label) != 'benign'
QUALIFY rank <= 6
"""

ATTACK_LABELS_BY_TARGET = """
SELECT dst_ip, row_number() OVER (PARTITION BY dst_ip ORDER BY count(*) DESC, label)::INT AS rank, label,
       count(*) AS flow_count, count(DISTINCT src_ip) AS sources,
       count(*) / sum(count(*)) OVER (PARTITION BY dst_ip) AS share
FROM flows WHERE dst_ip IS NOT NULL AND label NOT ILIKE '%benign%'
GROUP BY dst_ip, label
QUALIFY rank <= 6
"""

SELECT_PRESET_FLOWS = """
SELECT flow_id, label, coalesce(flow_duration, 0) AS flow_duration,
       coalesce(destination_port, 0) AS destination_port, coalesce(total_fwd_packets, 0) AS total_fwd_packets,
       count(*) OVER (PARTITION BY label) AS label_flows
FROM flows WHERE label IN ('ATTACK', 'BENIGN')
QUALIFY label_flows >= 3
"""
