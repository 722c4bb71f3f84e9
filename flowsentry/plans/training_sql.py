"""DuckDB SQL query for the stored test metrics of the deployed model variant."""

from flowsentry.plans.common_sql import (
    AVERAGE_PRECISION,
    CLASS_LIST,
    GUARDED_CLASS_EXPR,
    class_metrics_query,
    operating_points_query,
)
from flowsentry.schema import CLASSES

_PREDICTED_CLASS_COUNTS = ", ".join(
    f"count(*) FILTER (predicted_class = '{name}')" for name in CLASSES
)

STORED_TEST_METRICS = f"""
WITH deployed AS (SELECT *, {GUARDED_CLASS_EXPR} AS predicted_class FROM fold_predictions WHERE run_name = 'trees__weights')
SELECT if(scores.class_name = 'BENIGN', 'Normal', scores.class_name) AS class_name,
       row_number() OVER (ORDER BY support DESC, list_position({CLASS_LIST}, scores.class_name))::INT AS rank_no,
       support, recall, "precision", average_precision,
       (SELECT [{_PREDICTED_CLASS_COUNTS}] FROM deployed WHERE true_class = scores.class_name) AS confusion
FROM ({class_metrics_query("deployed", "run_name")}) AS scores
JOIN (SELECT class_name, {AVERAGE_PRECISION} AS average_precision
      FROM ({operating_points_query("deployed", "run_name")}) GROUP BY class_name) USING (class_name)
"""
