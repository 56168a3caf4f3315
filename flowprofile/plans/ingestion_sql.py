"""DuckDB reference queries for the ingestion jobs."""

from flowprofile.plans.inputs_sql import CAPTURES_CTE, NUMBER_OR_SPECIAL_PATTERN

CSV_COLUMN_NAMES = f"""
WITH {CAPTURES_CTE}
SELECT *, count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS clashes FROM header_fields
"""

CSV_HEADER_CHECK = f"""
WITH {CAPTURES_CTE}
SELECT file_id, status,
       headings[list_position(names, 'label')] AS label_heading,
       list_position(names, 'label') AS label_position,
       list_filter(['flow_duration', 'destination_port', 'total_fwd_packets'],
                   lambda name: NOT list_contains(names, name)) AS missing_presets,
       (SELECT count(*) FROM lines WHERE lines.file_id = headers.file_id AND is_data) AS data_lines
FROM headers
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {CAPTURES_CTE},
line_fields AS (
    SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS field FROM lines WHERE is_data),
typed AS (
    SELECT file_id, position, count(*) AS filled,
           bool_and(regexp_full_match(field, '[+-]?[0-9]+')) AS digits,
           CASE WHEN digits AND bool_and(TRY_CAST(field AS INT) IS NOT NULL) THEN 'int'
                WHEN digits AND bool_and(TRY_CAST(field AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(field, '{NUMBER_OR_SPECIAL_PATTERN}')) THEN 'double' END AS found
    FROM line_fields WHERE field != '' GROUP BY file_id, position)
SELECT file_id, position, clean_name, coalesce(filled, 0) AS filled, coalesce(found, 'string') AS inferred_type,
       inferred_type IN ('int', 'double') AND clean_name != 'label' AS is_feature
FROM header_fields LEFT JOIN typed USING (file_id, position)
"""

READ_FLOWS_CSV = f"WITH {CAPTURES_CTE} SELECT * FROM captured"

CSV_TO_PARQUET = f"""
WITH {CAPTURES_CTE},
judged AS (
    SELECT file_id, line_no,
           list_transform(
               ['flow_duration', 'destination_port', 'total_fwd_packets', 'flow_bytes_s', 'flow_packets_s'],
               lambda name: NOT regexp_full_match(fields[list_position(names, name)], '|{NUMBER_OR_SPECIAL_PATTERN}')) AS bad,
           CASE WHEN status IS DISTINCT FROM 'ok' THEN 'bad_file'
                WHEN NOT is_data THEN 'skipped'
                WHEN len(fields) != len(names) THEN 'field_count'
                WHEN fields[list_position(names, 'label')] = '' THEN 'no_label'
                WHEN list_contains(bad, true) THEN 'bad_number'
                ELSE 'stored' END AS outcome
    FROM lines)
SELECT file_id, outcome, count(*) AS line_count, min(line_no) AS first_line FROM judged GROUP BY ALL
"""

STORE_FLOWS_BY_LABEL = """
SELECT label, count(*) AS flow_count, count(DISTINCT flow_id) AS distinct_flows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM flows GROUP BY label
"""
