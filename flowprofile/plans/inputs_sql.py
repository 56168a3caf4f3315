"""Common table expressions (CTEs) shared by the reference queries of several jobs."""

from flowprofile.sources.tables import SIGNATURE_FEATURES


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render the template for each signature feature, substituting it for ``{f}``, and join the results."""
    return separator.join(template.format(f=feature) for feature in SIGNATURE_FEATURES)


def squared_distance(left: str, right: str) -> str:
    """Build SQL for the scaled squared distance between two rows over the signature features.

    ``scales`` must be in the query's FROM clause.
    """
    return (
        "("
        + render_per_feature(
            f"coalesce(pow(({left}.{{f}} - {right}.{{f}}) / scales.{{f}}, 2), 0)", " + "
        )
        + ")"
    )


NUMBERED_FLOWS_CTE = (
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM flows)"
)

# ``all_cells`` unpivots to one row per flow and column; ``cells`` keeps only the int and double columns.
FEATURE_VALUES_CTE = f"""{NUMBERED_FLOWS_CTE},
flow_columns AS (
    SELECT column_name AS feature, column_type, row_number() OVER () AS position FROM (DESCRIBE flows)),
all_cells AS (
    SELECT row_id, flow_id, label, received_at, feature, column_type, position, value,
           CASE WHEN isfinite(value) THEN value END AS finite,
           CASE WHEN isfinite(value) THEN value ELSE 0 END AS filled
    FROM (SELECT row_id, TRY_CAST(COLUMNS(* EXCLUDE row_id) AS DOUBLE) FROM numbered)
         UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE row_id)))
    JOIN flow_columns USING (feature)
    JOIN numbered USING (row_id)),
cells AS (SELECT * FROM all_cells WHERE column_type IN ('INTEGER', 'DOUBLE')),
features AS (
    SELECT feature, CASE WHEN min(filled) < max(filled) THEN stddev_samp(filled) END AS scale
    FROM cells GROUP BY feature HAVING bool_or(isnan(value)) OR min(finite) < max(finite))"""

# ``points`` has every flow with its signature features zero-filled; ``assigned`` has those assigned to a profile.
ASSIGNMENTS_CTE = f"""points AS MATERIALIZED (
    SELECT * REPLACE ({render_per_feature("CASE WHEN isfinite({f}::DOUBLE) THEN {f}::DOUBLE ELSE 0 END AS {f}")})
    FROM numbered),
scales AS (
    SELECT {render_per_feature("CASE WHEN min({f}) < max({f}) THEN stddev_samp({f}) END AS {f}")} FROM points),
assigned AS MATERIALIZED (
    SELECT p.*, s.profile_id, s.label || '_P' || s.profile_id AS profile_key,
           sqrt({squared_distance("p", "s")}) AS distance
    FROM points p JOIN signatures s USING (label), scales
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, s.profile_id) = 1)"""

VALID_RATINGS_CTE = """valid AS (
    SELECT DISTINCT * FROM ratings
    WHERE profile_key IS NOT NULL AND action IN (SELECT action FROM mitigations)
      AND effectiveness BETWEEN 0 AND 1 AND NOT isnan(effectiveness)),
pairs AS (
    SELECT profile_key, action, count(*) AS rating_count, avg(effectiveness) AS effectiveness
    FROM valid GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY profile_key ORDER BY round(effectiveness, 9) DESC, action)::INT AS rank
    FROM pairs)"""

VALID_RESPONSES_CTE = """valid_responses AS (
    SELECT DISTINCT * FROM responses
    WHERE action IN (SELECT action FROM mitigations)
      AND effectiveness BETWEEN 0 AND 1 AND NOT isnan(effectiveness))"""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_OR_SPECIAL_PATTERN = f"{NUMBER_PATTERN}|NaN|-?Infinity|-?Inf"


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\\1'))"""


def _text_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _numeric_field_sql(name: str) -> str:
    value = f"TRY_CAST({_text_field_sql(name)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({_text_field_sql(name)}, '{NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


CAPTURES_CTE = rf"""split_headers AS (
    SELECT file_id, header_line,
           CASE WHEN regexp_matches(header_line, '\S') THEN {_fields("header_line")} ELSE [] END AS headings
    FROM capture_files),
named_headers AS (
    SELECT *, list_transform(
        headings, lambda h: translate(lower(regexp_replace(h, '^\s+|\s+$', '', 'g')), ' /.', '___')) AS names
    FROM split_headers),
headers AS (
    SELECT *, CASE WHEN len(names) = 0 THEN 'empty'
                   WHEN NOT list_contains(names, 'label') THEN 'no_label'
                   WHEN list_unique(names) < len(names) THEN 'name_clash'
                   ELSE 'ok' END AS status
    FROM named_headers),
header_fields AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS position,
           unnest(headings) AS raw_name, unnest(names) AS clean_name
    FROM headers),
lines AS (
    SELECT *, {_fields("line_text")} AS fields,
           coalesce(regexp_matches(line_text, '\S'), false) AND line_text IS DISTINCT FROM header_line AS is_data
    FROM capture_lines LEFT JOIN headers USING (file_id)),
captured AS (
    SELECT file_id, line_no, {_text_field_sql("label")} AS label, {_text_field_sql("source_ip")} AS source_ip,
           {_numeric_field_sql("flow_duration")} AS flow_duration,
           {_numeric_field_sql("destination_port")} AS destination_port,
           {_numeric_field_sql("total_fwd_packets")} AS total_fwd_packets,
           {_numeric_field_sql("flow_bytes_s")} AS flow_bytes_s,
           {_text_field_sql("remark")} AS remark
    FROM lines WHERE status = 'ok' AND is_data)"""
