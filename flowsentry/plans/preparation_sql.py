"""DuckDB reference queries for the data preparation jobs."""

from flowsentry.plans.common_sql import (
    CLEAN_FLOWS_CTE,
    NORMALIZED_FLOWS_CTE,
    FEATURE_VALUES_CTE,
    IS_COMPLETE,
    MEASURE_COLUMNS,
    label_to_class_expr,
    feature_list_expr,
    string_list_literal,
)
from flowsentry.schema import INTEGER_MEASURES

CLEAN_FLOWS = f"""
WITH {NORMALIZED_FLOWS_CTE}, assessed AS (
    SELECT flow_id, source_file, label, init_win_bytes_forward AS fwd, init_win_bytes_backward AS bwd,
           CASE WHEN row_number() OVER (PARTITION BY {MEASURE_COLUMNS}, label ORDER BY source_file, flow_id) > 1
                    THEN 'duplicate'
                WHEN NOT coalesce(isfinite(flow_bytes_s) AND isfinite(flow_packets_s), false) THEN 'bad_rate'
                WHEN flow_duration IS NULL OR flow_duration < 0 THEN 'bad_duration'
                WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
                ELSE 'kept' END AS outcome
    FROM comparable)
SELECT flow_id, source_file, label, outcome,
       if(outcome = 'kept', if(fwd = -1, 0, fwd), NULL) AS init_win_bytes_forward,
       if(outcome = 'kept', (fwd = -1)::INT, NULL) AS init_win_bytes_forward_na,
       if(outcome = 'kept', if(bwd = -1, 0, bwd), NULL) AS init_win_bytes_backward,
       if(outcome = 'kept', (bwd = -1)::INT, NULL) AS init_win_bytes_backward_na
FROM assessed
"""

NARROWEST_INTEGER_TYPES = f"""
SELECT measure, min(x) AS min_value, max(x) AS max_value, (SELECT count(*) FROM flows) - count(x) AS n_null,
       CASE WHEN count(x) = 0 OR min(x) >= -128 AND max(x) <= 127 THEN 'tinyint'
            WHEN min(x) >= -32768 AND max(x) <= 32767 THEN 'smallint'
            WHEN min(x) >= -2147483648 AND max(x) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrowest_type
FROM (SELECT unnest({string_list_literal(INTEGER_MEASURES)}) AS measure)
LEFT JOIN (UNPIVOT flows ON {", ".join(INTEGER_MEASURES)} INTO NAME measure VALUE x) USING (measure)
GROUP BY measure
"""

TRAINING_MATRIX = f"""
WITH {CLEAN_FLOWS_CTE}
SELECT flow_id, {feature_list_expr()} AS features, (label <> 'BENIGN')::INT AS is_attack,
       {label_to_class_expr("label")} AS class_name, if(label = 'BENIGN', 'Normal', class_name) AS display_name
FROM clean
"""

BALANCED_CLASS_WEIGHTS = f"""
WITH {CLEAN_FLOWS_CTE}, grouped AS (SELECT flow_id, {label_to_class_expr("label")} AS class_name, label = 'BENIGN' AS normal FROM clean)
SELECT flow_id, class_name,
       if(class_name IS NULL, NULL, count(class_name) OVER ()
          / (count(DISTINCT class_name) OVER () * count(*) OVER (PARTITION BY class_name))) AS class_weight,
       count(*) OVER () / (count(DISTINCT normal) OVER () * count(*) OVER (PARTITION BY normal)) AS binary_weight
FROM grouped
"""

MONDAY_BASELINE_CHECK = f"""
WITH {CLEAN_FLOWS_CTE}
SELECT source_file, count(*) AS n_rows, count(*) FILTER (label = 'BENIGN') AS n_benign,
       count(*) FILTER (label IS NULL) AS n_unlabelled, n_rows - n_benign - n_unlabelled AS n_attack,
       count(*) FILTER (label = 'BENIGN' AND flow_id IN (SELECT flow_id FROM clean)) AS n_usable,
       n_attack = 0 AS passed
FROM flows WHERE source_file LIKE 'Monday%' GROUP BY source_file
"""

STANDARDIZE_ON_MONDAY = f"""
WITH {FEATURE_VALUES_CTE}
SELECT flow_id, is_baseline AS is_reference, list((x - centre) / spread ORDER BY place) AS scaled
FROM feature_cells JOIN scaling USING (feature) GROUP BY flow_id, is_baseline
"""
