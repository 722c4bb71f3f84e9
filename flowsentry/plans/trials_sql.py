"""DuckDB SQL query that evaluates the stored models on new captures."""

from flowsentry.plans.captures_sql import CONSOLIDATED_CTE
from flowsentry.plans.common_sql import (
    IS_COMPLETE,
    MEASURE_COLUMNS,
    SCORED_CTE,
    label_to_class_expr,
    feature_list_expr,
)

EVALUATE_ON_NEW_CAPTURES = f"""
WITH RECURSIVE {CONSOLIDATED_CTE}, vectors AS MATERIALIZED (
    SELECT min(flow_id) AS id, label, {feature_list_expr()} AS features
    FROM consolidated WHERE {IS_COMPLETE} AND flow_duration >= 0 GROUP BY {MEASURE_COLUMNS}, label
), {SCORED_CTE}
SELECT label, count(*) AS n_flows, count(*) FILTER (assigned_class = {label_to_class_expr("label")}) AS n_right_class,
       count(*) FILTER (class_name <> 'Normal') AS n_alerts, count(*) FILTER (verdict = 'Attack') AS n_called_attack,
       count(*) FILTER (anomalous) AS n_anomalous,
       count(*) FILTER (anomalous AND class_name = 'Normal' AND verdict = 'Normal') AS n_detector_only,
       count(*) FILTER (NOT anomalous AND class_name = 'Normal' AND verdict = 'Normal') AS n_unflagged,
       1 - n_unflagged / n_flows AS flagged_share
FROM scored GROUP BY label
"""
