"""DuckDB SQL equivalents of the triage jobs."""

from flowsentry.plans.common_sql import (
    ARGMAX_CLASS_EXPR,
    LOGGED_FLOWS_CTE,
    RESULT_COLUMNS,
    SCORABLE_FLOWS_CTE,
    SCORED_CTE,
    detector_flags_query,
)

SCORE_FLOWS = f"WITH RECURSIVE {SCORABLE_FLOWS_CTE}, {SCORED_CTE} SELECT id AS flow_id, {RESULT_COLUMNS} FROM scored"

EXPORT_FULL_RESULTS = (
    f"WITH {LOGGED_FLOWS_CTE} SELECT batch_id, row_no, {RESULT_COLUMNS} FROM logged"
)

EXPORT_FILTERED_ALERTS = f"""
WITH {LOGGED_FLOWS_CTE}, alerts AS (SELECT batch_id, row_no, {RESULT_COLUMNS} FROM logged WHERE assigned_class <> 'BENIGN')
SELECT 'all' AS filter_name, * FROM alerts
UNION ALL
SELECT 'odd_floods', * FROM alerts
WHERE (class_name = 'DDoS' OR class_name LIKE 'DoS%') AND confidence >= 0.9 AND anomalous
UNION ALL
SELECT 'quiet', * FROM alerts
WHERE class_name IN ('Bot', 'PortScan', 'Web Attack') AND confidence >= 0.5 AND NOT anomalous
"""

REVIEW_LOAD = f"""
WITH {LOGGED_FLOWS_CTE}
SELECT batch_id, count(*) AS n_flows, count(*) FILTER (assigned_class <> 'BENIGN') AS n_alerts,
       100 * (n_flows - n_alerts) / n_flows AS reduction_pct, count(*) FILTER (anomalous) AS n_anomalous
FROM logged GROUP BY batch_id
"""

ASSIGNED_CLASS_SUMMARY = f"""
WITH {LOGGED_FLOWS_CTE}
SELECT batch_id, class_name, class_name <> 'Normal' AS is_alert, count(*) AS n_flows,
       avg(confidence) AS mean_confidence,
       row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, class_name)::INT AS rank_no
FROM logged GROUP BY batch_id, class_name
"""

ALERTS_BY_TYPE = f"""
WITH {LOGGED_FLOWS_CTE}
SELECT class_name, count(*) AS n_alerts, avg(confidence) AS mean_confidence,
       count(*) FILTER (attack_prob >= 0.5) AS n_called_attack, count(*) FILTER (anomalous) AS n_anomalous
FROM logged WHERE assigned_class <> 'BENIGN' GROUP BY class_name
"""

ANOMALOUS_FLOW_QUEUE = f"""
WITH {LOGGED_FLOWS_CTE}
SELECT batch_id, row_no, row_number() OVER (PARTITION BY batch_id ORDER BY forest_score, row_no) AS queue_no,
       class_name, confidence, forest_score
FROM logged WHERE anomalous
"""

MODEL_DISAGREEMENTS = f"""
WITH {LOGGED_FLOWS_CTE}
SELECT batch_id, row_no, attack_prob >= 0.5 AS by_binary, anomalous AS by_detector, {ARGMAX_CLASS_EXPR} = 'Bot' AS bot_suppressed,
       confidence, attack_prob, forest_score
FROM logged WHERE assigned_class = 'BENIGN' AND (by_binary OR by_detector OR bot_suppressed)
"""

ANOMALY_BUDGET_SWEEP = f"""
WITH {LOGGED_FLOWS_CTE}
SELECT batch_id, detector, budget_pct, count(score) AS n_scored, count(*) FILTER (flagged) AS n_flagged,
       100 * avg(flagged::INT) AS flagged_pct
FROM {detector_flags_query("logged")} GROUP BY batch_id, detector, budget_pct
"""
