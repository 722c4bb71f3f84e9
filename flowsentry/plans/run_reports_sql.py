"""DuckDB SQL equivalents of the cross-validation run reports."""

from flowsentry.plans.common_sql import (
    ARGMAX_CLASS_EXPR,
    AVERAGE_PRECISION,
    CLASS_LIST,
    GUARDED_CLASS_EXPR,
    class_metrics_query,
    operating_points_query,
    safe_divide,
)
from flowsentry.schema import CLASSES

_PREDICTED_CTE = f"predicted AS (SELECT *, {ARGMAX_CLASS_EXPR} AS predicted_class FROM fold_predictions)"
_FOLD_METRICS_CTE = f"{_PREDICTED_CTE}, per_fold AS ({class_metrics_query('predicted', 'run_name, fold_no')})"
_CONFUSION_MATRICES_CTE = f"""{_PREDICTED_CTE}, matrices AS (
    SELECT run_name, true_class, predicted_class, count(sample_id) AS n_rows,
           (sum(count(sample_id)) OVER (PARTITION BY run_name, true_class))::BIGINT AS support
    FROM (SELECT *, unnest({CLASS_LIST}) AS predicted_class
          FROM (SELECT run_name, unnest({CLASS_LIST}) AS true_class FROM predicted GROUP BY run_name))
    LEFT JOIN predicted USING (run_name, true_class, predicted_class)
    GROUP BY run_name, true_class, predicted_class)"""

MACRO_F1_RANKING = f"""
WITH {_FOLD_METRICS_CTE}
SELECT run_name, count(*) AS n_folds, avg(f1) AS macro_f1_mean, stddev_pop(f1) AS macro_f1_sd,
       min(f1) AS macro_f1_worst,
       row_number() OVER (ORDER BY round(avg(f1), 9) DESC, run_name)::INT AS rank_no
FROM (SELECT run_name, avg(f1) AS f1 FROM per_fold WHERE occurs GROUP BY run_name, fold_no) GROUP BY run_name
"""

CLASSIFICATION_REPORT = f"""
WITH {_PREDICTED_CTE}, scores AS (SELECT * FROM ({class_metrics_query("predicted", "run_name")}) WHERE occurs)
SELECT run_name, class_name, support, "precision", recall, f1 FROM scores
UNION ALL
SELECT run_name, 'macro avg', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1) FROM scores GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', sum(support)::BIGINT, weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support)
FROM scores GROUP BY run_name
"""

_RECALL_COLUMNS = ", ".join(
    f"avg(recall) FILTER (class_name = '{name}') AS {name.lower().replace(' ', '_').replace('-', '_')}"
    for name in CLASSES
)

RECALL_BY_RUN = f"WITH {_FOLD_METRICS_CTE} SELECT run_name, {_RECALL_COLUMNS} FROM per_fold GROUP BY run_name"

CONFUSION_MATRICES = f"""
WITH {_CONFUSION_MATRICES_CTE}
SELECT run_name, true_class, predicted_class, n_rows, n_rows / nullif(support, 0) AS row_share,
       row_number() OVER (PARTITION BY run_name, predicted_class
                          ORDER BY support DESC, list_position({CLASS_LIST}, true_class))::INT AS size_rank
FROM matrices
"""

AVERAGE_PRECISION_BY_CLASS = f"""
SELECT run_name, class_name, sum(positives)::BIGINT AS support, count(*) AS n_thresholds,
       {AVERAGE_PRECISION} AS average_precision
FROM ({operating_points_query("fold_predictions", "run_name")}) GROUP BY run_name, class_name
"""

PRECISION_RECALL_CURVES = f"""
WITH points AS (
    SELECT run_name, class_name, threshold, "precision", recall
    FROM ({operating_points_query("fold_predictions", "run_name")})
    WHERE support > 0 AND class_name IN ('Bot', 'Web Attack', 'SSH-Patator', 'DoS Slowhttptest', 'DoS slowloris')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_name, class_name ORDER BY threshold NULLS LAST) - 1 AS point_no,
           count(*) OVER (PARTITION BY run_name, class_name) AS n_points
    FROM (SELECT * FROM points UNION SELECT run_name, class_name, NULL, 1, 0 FROM points))
SELECT run_name, class_name, point_no, threshold, "precision", recall FROM numbered
WHERE n_points <= 400 OR point_no IN list_transform(range(400), lambda i: i * (n_points - 1) // 399)
"""

FALSE_ALARM_SOURCES = f"""
WITH {_CONFUSION_MATRICES_CTE}
SELECT run_name,
       row_number() OVER (PARTITION BY run_name ORDER BY n_rows DESC, list_position({CLASS_LIST}, predicted_class))::INT
           AS rank_no,
       predicted_class, n_rows, support AS n_normal,
       (sum(n_rows) OVER (PARTITION BY run_name))::BIGINT AS n_false_alarms,
       n_false_alarms / n_normal AS false_alarm_rate
FROM matrices WHERE true_class = 'BENIGN' AND predicted_class <> 'BENIGN' AND support > 0 QUALIFY rank_no <= 3
"""

BOT_THRESHOLD_SWEEP = f"""
WITH {_PREDICTED_CTE}
SELECT run_name, threshold, count(*) FILTER (true_class = 'Bot') AS support, count(*) FILTER (alarm) AS n_alarms,
       count(*) FILTER (alarm AND true_class = 'Bot') AS n_correct, {safe_divide("n_correct", "n_alarms")} AS "precision",
       {safe_divide("n_correct", "support")} AS recall
FROM (SELECT *, predicted_class = 'Bot' AND class_probs[2]::DOUBLE >= threshold AS alarm
      FROM (SELECT *, unnest([0, 0.5, 0.9, 0.99, 0.999, 0.9999]::DOUBLE[]) AS threshold FROM predicted))
GROUP BY run_name, threshold
"""

DECISION_RULE_COMPARISON = f"""
WITH decided AS (
    SELECT *, {ARGMAX_CLASS_EXPR} AS plain, unnest(['argmax', 'guarded']) AS decision_rule,
           unnest([{ARGMAX_CLASS_EXPR}, {GUARDED_CLASS_EXPR}]) AS predicted_class
    FROM fold_predictions)
SELECT run_name, decision_rule, avg(f1) FILTER (occurs) AS macro_f1,
       avg(f1) FILTER (class_name <> 'BENIGN') AS attack_macro_f1, n_changed
FROM ({class_metrics_query("decided", "run_name, decision_rule")})
JOIN (SELECT run_name, decision_rule, count(*) FILTER (predicted_class <> plain) AS n_changed FROM decided GROUP BY ALL)
    USING (run_name, decision_rule)
GROUP BY run_name, decision_rule, n_changed
"""

PORT_ABLATION_DELTAS = f"""
WITH {_FOLD_METRICS_CTE}
SELECT class_name, avg(recall) FILTER (run_name = 'trees__weights') AS recall_with,
       avg(recall) FILTER (run_name = 'trees__weights__no_port') AS recall_without,
       recall_without - recall_with AS recall_delta,
       avg("precision") FILTER (run_name = 'trees__weights') AS precision_with,
       avg("precision") FILTER (run_name = 'trees__weights__no_port') AS precision_without,
       precision_without - precision_with AS precision_delta
FROM (SELECT unnest({CLASS_LIST}) AS class_name) LEFT JOIN per_fold USING (class_name) GROUP BY class_name
"""

CONDENSE_EXPERIMENT_RESULTS = f"""
WITH {_FOLD_METRICS_CTE}, ranking AS (
    SELECT run_name, fold_no, class_name, {AVERAGE_PRECISION} AS ap
    FROM ({operating_points_query("fold_predictions", "run_name, fold_no")}) GROUP BY run_name, fold_no, class_name)
SELECT run_name, class_name, count(*) AS n_folds, avg(recall) AS recall_mean, stddev_samp(recall) AS recall_sd,
       avg("precision") AS precision_mean, stddev_samp("precision") AS precision_sd,
       avg(ap) AS ap_mean, stddev_samp(ap) AS ap_sd
FROM per_fold JOIN ranking USING (run_name, fold_no, class_name) GROUP BY run_name, class_name
"""
