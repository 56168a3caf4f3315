"""DuckDB reference queries for the preparation jobs."""

from flowprofile.plans.inputs_sql import FEATURE_VALUES_CTE

FEATURE_SCREENING = f"""
WITH {FEATURE_VALUES_CTE},
verdicts AS (
    SELECT feature, position,
           CASE WHEN column_type NOT IN ('INTEGER', 'DOUBLE') THEN 'wrong_type'
                WHEN feature IN (SELECT feature FROM features) THEN 'kept'
                WHEN feature IN (SELECT feature FROM cells WHERE finite IS NOT NULL) THEN 'constant'
                ELSE 'no_values' END AS verdict
    FROM flow_columns WHERE feature != 'label')
SELECT feature AS column_name, verdict,
       CASE WHEN verdict = 'kept'
            THEN row_number() OVER (PARTITION BY verdict ORDER BY position) - 1 END::INT AS feature_index
FROM verdicts
"""

COLUMN_SPREAD = f"""
WITH {FEATURE_VALUES_CTE}
SELECT feature AS column_name, count(finite) AS finite_values, avg(finite) AS mean,
       stddev_pop(finite) AS deviation, min(finite) AS minimum, max(finite) AS maximum
FROM flow_columns LEFT JOIN all_cells USING (feature, column_type)
WHERE column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
  AND feature NOT IN ('flow_id', 'sensor_id')
GROUP BY feature
"""

MISSING_VALUE_AUDIT = f"""
WITH {FEATURE_VALUES_CTE}
SELECT label, feature, count(*) AS flow_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count,
       avg(finite) AS finite_mean, avg(filled) AS filled_mean
FROM cells GROUP BY ALL
"""

SENSOR_BLIND_SPOTS = f"""
WITH {FEATURE_VALUES_CTE},
gaps AS (SELECT sensor_id, feature, (finite IS NULL)::INT AS missing FROM cells JOIN numbered USING (row_id)),
shares AS (SELECT sensor_id, feature, count(*) AS flow_count, avg(missing) AS missing_share FROM gaps GROUP BY ALL)
SELECT *, (SELECT avg(missing) FROM gaps g
           WHERE g.feature = shares.feature AND g.sensor_id != shares.sensor_id) AS others_missing_share
FROM shares WHERE missing_share > others_missing_share + 0.5
"""

FEATURE_CORRELATION = f"""
WITH {FEATURE_VALUES_CTE},
kept AS (SELECT row_id, feature, filled, scale FROM cells JOIN features USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       covar_samp(a.filled / a.scale, b.filled / b.scale) AS correlation,
       coalesce(abs(correlation) >= 0.95, false) AS redundant
FROM kept a JOIN kept b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
"""

CLEAN_FLOWS = f"""
WITH {FEATURE_VALUES_CTE}
SELECT flow_id, label, list(cells.filled ORDER BY position) AS features, (count(*) - count(finite))::INT AS filled
FROM cells JOIN features USING (feature)
GROUP BY row_id, flow_id, label
"""

PREPARE_FEATURES = f"""
WITH {FEATURE_VALUES_CTE},
dictionary AS (
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_idx
    FROM flows WHERE label IS NOT NULL GROUP BY label)
SELECT flow_id, label, label_idx, list(coalesce(filled / scale, 0) ORDER BY position) AS scaled
FROM cells JOIN features USING (feature) LEFT JOIN dictionary USING (label)
GROUP BY row_id, flow_id, label, label_idx
"""

MERGE_SCALER_STATISTICS = f"""
WITH {FEATURE_VALUES_CTE},
days AS (SELECT DISTINCT received_at::DATE AS received_day FROM flows)
SELECT received_day, feature, count(*) AS flow_count, avg(filled) AS mean, stddev_samp(filled) AS scale
FROM days JOIN cells ON received_at::DATE <= received_day
GROUP BY ALL
"""
