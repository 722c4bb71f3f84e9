"""DuckDB reference queries for the monitoring jobs."""

from flowsentry.plans.common_sql import (
    AVERAGE_PRECISION,
    CLASS_LIST,
    FEATURE_VALUES_CTE,
    REVIEWED_FLOWS_CTE,
    detector_flags_query,
    label_to_class_expr,
    class_metrics_query,
    operating_points_query,
    safe_divide,
)

_CLASSIFIED_CTE = f"""{REVIEWED_FLOWS_CTE}, typed AS (
    SELECT 'deployed' AS model, {label_to_class_expr("true_label")} AS true_class, assigned_class AS predicted_class, class_probs
    FROM reviewed WHERE true_class IN {CLASS_LIST}
), scores AS ({class_metrics_query("typed", "model")})"""

EXPORT_MODEL_SCORECARD = f"""
WITH {_CLASSIFIED_CTE}, ranking AS (
    SELECT class_name, {AVERAGE_PRECISION} AS ap FROM ({operating_points_query("typed", "model")}) GROUP BY class_name)
SELECT if(class_name = 'BENIGN', 'Normal', class_name) AS class_name, coalesce(support, 0) AS support,
       coalesce(recall, 0) AS recall, coalesce("precision", 0) AS "precision", coalesce(ap, 0) AS average_precision
FROM (SELECT unnest({CLASS_LIST}) AS class_name)
LEFT JOIN scores USING (class_name) LEFT JOIN ranking USING (class_name)
"""

BINARY_VERDICT_METRICS = f"""
WITH {REVIEWED_FLOWS_CTE}
SELECT count(*) FILTER (attack AND raised) AS tp, count(*) FILTER (NOT attack AND raised) AS fp,
       count(*) FILTER (attack AND NOT raised) AS fn, count(*) FILTER (NOT attack AND NOT raised) AS tn,
       {safe_divide("tp", "tp + fn")} AS recall, {safe_divide("tp", "tp + fp")} AS "precision",
       coalesce(list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]), 0) AS macro_f1,
       count(*) FILTER (true_label = 'Heartbleed') AS heartbleed_flows,
       count(*) FILTER (true_label = 'Heartbleed' AND raised) AS heartbleed_detected,
       count(*) FILTER (true_label = 'Infiltration') AS infiltration_flows,
       count(*) FILTER (true_label = 'Infiltration' AND raised) AS infiltration_detected
FROM (SELECT true_label, true_label <> 'BENIGN' AS attack, attack_prob >= 0.5 AS raised FROM reviewed)
"""

TRUTH_HIT_RATE = f"""
WITH {REVIEWED_FLOWS_CTE}, strays AS (SELECT * FROM truth ANTI JOIN logged USING (batch_id, row_no))
SELECT logged.batch_id, count(*) AS n_flows, count(true_label) AS n_labelled,
       count(*) FILTER ((true_label = 'BENIGN') = (assigned_class = 'BENIGN')) AS n_hits,
       n_hits / nullif(n_labelled, 0) AS hit_rate,
       (SELECT count(*) FROM strays WHERE strays.batch_id = logged.batch_id) AS n_stray
FROM logged LEFT JOIN truth USING (batch_id, row_no) GROUP BY logged.batch_id
"""

RELEASE_GATES = f"""
WITH {_CLASSIFIED_CTE}
SELECT 'false_alarm_rate' AS gate, count(*) AS n_flows, avg((assigned_class <> 'BENIGN')::INT) AS measured,
       coalesce(measured <= 0.002, false) AS passed
FROM reviewed WHERE true_label = 'BENIGN'
UNION ALL
SELECT 'macro_f1', coalesce(sum(support), 0)::BIGINT, avg(f1), coalesce(avg(f1) >= 0.94, false) FROM scores WHERE occurs
UNION ALL
SELECT gate, count(anomalous), avg(anomalous::INT), coalesce(avg(anomalous::INT) > 0.4, false)
FROM (SELECT unnest(['Heartbleed', 'Infiltration', 'DoS slowloris']) AS gate) LEFT JOIN reviewed ON gate = true_label
GROUP BY gate
"""

DETECTOR_RECALL_BY_ATTACK = f"""
WITH {REVIEWED_FLOWS_CTE}
SELECT detector, budget_pct, coalesce(true_label, 'ALL ATTACKS') AS true_label, count(*) AS n_flows,
       count(*) FILTER (flagged) AS n_flagged, avg(flagged::INT) AS recall
FROM {detector_flags_query("reviewed")} WHERE true_label <> 'BENIGN' AND score IS NOT NULL
GROUP BY detector, budget_pct, ROLLUP (true_label)
"""

DETECTOR_FALSE_ALARMS_BY_FILE = f"""
WITH {REVIEWED_FLOWS_CTE}
SELECT detector, budget_pct, source_file, count(*) AS n_normal, count(*) FILTER (flagged) AS n_flagged,
       avg(flagged::INT) AS false_alarm_rate
FROM {detector_flags_query("reviewed")} WHERE true_label = 'BENIGN' AND score IS NOT NULL
GROUP BY detector, budget_pct, source_file
"""

DRIFT_REPORT = f"""
WITH {REVIEWED_FLOWS_CTE}, rates AS (
    SELECT budget_pct, split_part(source_file, '.', 1) AS day_section, count(*) AS n_normal,
           count(*) FILTER (flagged) AS n_flagged
    FROM {detector_flags_query("reviewed")} WHERE true_label = 'BENIGN' AND detector = 'forest' GROUP BY ALL)
SELECT budget_pct, day_section, coalesce(display_name, day_section) AS display_name, sort_order, n_normal, n_flagged,
       n_flagged / n_normal AS false_alarm_rate, false_alarm_rate / (budget_pct / 100) AS times_budget,
       row_number() OVER (PARTITION BY budget_pct
                          ORDER BY false_alarm_rate DESC, sort_order NULLS LAST, day_section) = 1 AS is_worst
FROM rates LEFT JOIN day_sections USING (day_section)
"""

FEATURE_DRIFT_BY_SECTION = f"""
WITH {FEATURE_VALUES_CTE}
SELECT split_part(source_file, '.', 1) AS day_section, feature, count(*) AS n_flows,
       (favg(x) - centre) / spread AS mean_shift, stddev_pop(x) / spread AS spread_ratio
FROM feature_cells JOIN scaling USING (feature) WHERE label = 'BENIGN' AND NOT is_baseline
GROUP BY day_section, feature, centre, spread
"""

ANOMALY_SCORE_DENSITY = f"""
WITH {REVIEWED_FLOWS_CTE}, grid AS (
    SELECT true_label, count(*) AS n_flows, stddev_samp(forest_score) * pow(count(*), -0.2) AS bandwidth,
           unnest(range(101))::INT AS grid_no
    FROM reviewed GROUP BY true_label HAVING count(*) >= 5 AND min(forest_score) < max(forest_score))
SELECT true_label, grid_no, (grid_no - 100) / 100 AS grid_score, n_flows, bandwidth,
       round(avg(exp(-pow(((grid_no - 100) / 100 - forest_score) / bandwidth, 2) / 2)
                 / (bandwidth * sqrt(2 * pi()))), 12) AS density
FROM grid JOIN reviewed USING (true_label) GROUP BY true_label, grid_no, n_flows, bandwidth
"""

RECALIBRATE_DETECTOR_CUTS = f"""
WITH {REVIEWED_FLOWS_CTE}, baseline AS (
    SELECT detector, budget_pct, list(score ORDER BY score) AS sorted, budget_pct / 100 * (count(*) - 1) AS place
    FROM {detector_flags_query("reviewed")} WHERE true_label = 'BENIGN' AND source_file LIKE 'Monday%' AND score IS NOT NULL
    GROUP BY detector, budget_pct)
SELECT detector, budget_pct, coalesce(len(sorted), 0) AS n_reference, cut_score AS old_cut,
       sorted[floor(place)::BIGINT + 1] * (1 - place % 1) + sorted[ceil(place)::BIGINT + 1] * (place % 1) AS new_cut
FROM detector_cuts LEFT JOIN baseline USING (detector, budget_pct)
"""

DAILY_RECALIBRATION_BACKTEST = f"""
WITH {REVIEWED_FLOWS_CTE}, dated AS (
    SELECT flow_time::DATE AS flow_date, true_label = 'BENIGN' AS normal, forest_score, anomalous FROM reviewed
    WHERE flow_time IS NOT NULL
), cuts AS (
    SELECT flow_date,
           lag(list(forest_score ORDER BY forest_score)[ceil(count(*) / 100)::BIGINT]) OVER (ORDER BY flow_date)
               AS rolling_cut
    FROM dated WHERE normal GROUP BY flow_date)
SELECT flow_date, count(*) FILTER (normal) AS n_normal, count(*) FILTER (NOT normal) AS n_attack, rolling_cut,
       count(*) FILTER (normal AND anomalous) AS false_alarms_stored,
       count(*) FILTER (NOT normal AND anomalous) AS caught_stored,
       if(rolling_cut IS NULL, NULL, count(*) FILTER (normal AND forest_score < rolling_cut)) AS false_alarms_rolling,
       if(rolling_cut IS NULL, NULL, count(*) FILTER (NOT normal AND forest_score < rolling_cut)) AS caught_rolling
FROM dated JOIN cuts USING (flow_date) GROUP BY flow_date, rolling_cut
"""

DETECTOR_BUDGET_PIVOT = f"""
SELECT detector, metric, group_name, n_flows, max(share) FILTER (budget_pct = 0.5) AS budget_0_5,
       max(share) FILTER (budget_pct = 1) AS budget_1, max(share) FILTER (budget_pct = 2) AS budget_2
FROM (SELECT detector, 'recall' AS metric, true_label AS group_name, n_flows, budget_pct, recall AS share
      FROM ({DETECTOR_RECALL_BY_ATTACK})
      UNION ALL
      SELECT detector, 'false_alarm_rate', source_file, n_normal, budget_pct, false_alarm_rate
      FROM ({DETECTOR_FALSE_ALARMS_BY_FILE}))
GROUP BY ALL
"""
