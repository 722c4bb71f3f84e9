"""DuckDB reference SQL for each streaming job's final table, after all input is processed."""

from flowsentry.plans.common_sql import (
    CLEAN_FLOWS_CTE,
    LOGGED_FLOWS_CTE,
    REVIEWED_FLOWS_CTE,
)
from flowsentry.plans.uploads_sql import SCORE_UPLOADS

STREAM_ALERT_COUNTS = f"""
WITH {LOGGED_FLOWS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTES, flow_time) AS window_start, class_name, count(*) AS n_alerts,
       avg(confidence) AS mean_confidence, min(forest_score) AS lowest_forest_score,
       count(*) FILTER (logged_at > flow_time + INTERVAL 1 HOUR) AS n_late
FROM logged WHERE assigned_class <> 'BENIGN' AND flow_time IS NOT NULL GROUP BY window_start, class_name
"""

STREAM_FALSE_ALARM_WINDOWS = f"""
WITH {REVIEWED_FLOWS_CTE}
SELECT date_trunc('hour', flow_time) AS window_start, count(*) AS n_normal, count(*) FILTER (anomalous) AS n_flagged,
       n_flagged / n_normal AS false_alarm_rate, 100 * n_flagged > n_normal AS over_budget
FROM reviewed WHERE true_label = 'BENIGN' AND flow_time IS NOT NULL GROUP BY window_start
"""

STREAM_CLEAN_FLOWS = (
    f"WITH {CLEAN_FLOWS_CTE} SELECT flow_id, source_file, label, n_copies FROM clean"
)

STREAM_TRUTH_CONFUSION = f"""
WITH {REVIEWED_FLOWS_CTE}
SELECT true_label, assigned_class, count(*) AS n_flows FROM reviewed GROUP BY true_label, assigned_class
"""

STREAM_SCORE_UPLOADS = f"""
SELECT upload_id, class_name, count(*) AS n_flows, avg(confidence) AS mean_confidence,
       count(*) FILTER (attack_prob >= 0.5) AS n_called_attack, count(*) FILTER (anomalous) AS n_anomalous
FROM ({SCORE_UPLOADS}) GROUP BY upload_id, class_name
"""
