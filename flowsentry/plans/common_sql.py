"""DuckDB CTEs and SQL expressions shared by the reference queries.

They favour readability over performance and share no logic with the Spark implementation.
"""

from collections.abc import Callable, Iterable

from flowsentry.schema import (
    CLASSES,
    FEATURE_MEASURES,
    FEATURES,
    FLOAT_MEASURES,
    INDICATORS,
    MEASURES,
)


def string_list_literal(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def feature_list_expr(to_expr: Callable[[str], str] = str) -> str:
    measures = [
        (
            f"if({to_expr(name)} = -1, 0, {to_expr(name)})"
            if name in INDICATORS
            else to_expr(name)
        )
        for name in FEATURE_MEASURES
    ]
    indicators = [f"{to_expr(name)} = -1" for name in INDICATORS]
    return (
        "[" + ", ".join(f"({expr})::FLOAT" for expr in (*measures, *indicators)) + "]"
    )


def label_to_class_expr(label: str) -> str:
    return f"""
        CASE WHEN {label} IN ('Web Attack - Brute Force', 'Web Attack - XSS', 'Web Attack - Sql Injection')
             THEN 'Web Attack' WHEN {label} NOT IN ('Heartbleed', 'Infiltration') THEN {label} END"""


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def class_metrics_query(source: str, keys: str) -> str:
    """Build a query for counts, precision, recall and F1 per ``keys`` and class from true_class and predicted_class."""
    return f"""
        SELECT *, {safe_divide("tp", "support")} AS recall, {safe_divide("tp", "n_predicted")} AS "precision",
               {safe_divide("2 * tp", "support + n_predicted")} AS f1, support + n_predicted > 0 AS occurs
        FROM (SELECT {keys}, class_name, count(*) FILTER (true_class = class_name) AS support,
                     count(*) FILTER (predicted_class = class_name) AS n_predicted,
                     count(*) FILTER (true_class = class_name AND predicted_class = class_name) AS tp
              FROM (SELECT *, unnest({CLASS_LIST}) AS class_name FROM {source}) GROUP BY ALL)"""


def operating_points_query(source: str, keys: str) -> str:
    """Build a query for the precision-recall curve per ``keys`` and class.

    Each distinct probability is a threshold. ``positives`` counts the positives at exactly that
    threshold, while precision and recall cover all rows at or above it.
    """
    return f"""
        SELECT *, sum(positives) OVER down / sum(n) OVER down AS "precision",
               {safe_divide("sum(positives) OVER down", "sum(positives) OVER whole")} AS recall,
               sum(positives) OVER whole AS support
        FROM (SELECT {keys}, class_name, threshold, count(*) AS n,
                     count(*) FILTER (true_class = class_name) AS positives
              FROM (SELECT *, unnest({CLASS_LIST}) AS class_name, unnest(class_probs::DOUBLE[]) AS threshold
                    FROM {source})
              GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {keys}, class_name),
               down AS (PARTITION BY {keys}, class_name ORDER BY threshold DESC)"""


CLASS_LIST = string_list_literal(CLASSES)
FEATURE_NAMES = string_list_literal(FEATURES)
MEASURE_COLUMNS = ", ".join(MEASURES)
AVERAGE_PRECISION = safe_divide('sum(positives * "precision")', "sum(positives)")
IS_COMPLETE = " AND ".join(
    ["label IS NOT NULL", *(f"coalesce(isfinite({name}), false)" for name in MEASURES)]
)

NORMALIZED_FLOWS_CTE = f"""comparable AS (
    SELECT * REPLACE ({", ".join(f"if(isnan({name}), NULL, {name} + 0) AS {name}" for name in FLOAT_MEASURES)})
    FROM flows)"""

CLEAN_FLOWS_CTE = f"""{NORMALIZED_FLOWS_CTE}, clean AS (
    SELECT *, count(*) OVER (PARTITION BY {MEASURE_COLUMNS}, label) AS n_copies
    FROM comparable WHERE {IS_COMPLETE} AND flow_duration >= 0
    QUALIFY row_number() OVER (PARTITION BY {MEASURE_COLUMNS}, label ORDER BY source_file, flow_id) = 1)"""

FEATURE_VALUES_CTE = f"""{CLEAN_FLOWS_CTE}, feature_cells AS (
    SELECT flow_id, source_file, label, label = 'BENIGN' AND source_file LIKE 'Monday%' AS is_baseline,
           unnest({FEATURE_NAMES}) AS feature, unnest(range({len(FEATURES)})) AS place,
           unnest({feature_list_expr()}::DOUBLE[]) AS x
    FROM clean
), scaling AS (
    SELECT feature, favg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM feature_cells WHERE is_baseline GROUP BY feature)"""

ARGMAX_CLASS_EXPR = f"{CLASS_LIST}[list_position(class_probs, list_max(class_probs))]"
_ELIGIBLE_PROBS = "list_transform(class_probs::DOUBLE[], lambda p, i: if(i = 2 AND p < 0.999::DOUBLE, -1, p))"
GUARDED_CLASS_EXPR = (
    f"{CLASS_LIST}[list_position({_ELIGIBLE_PROBS}, list_max({_ELIGIBLE_PROBS}))]"
)
FOREST_THRESHOLD = (
    "(SELECT cut_score FROM detector_cuts WHERE detector = 'forest' AND budget_pct = 1)"
)
DECISION_COLUMNS = f"""
    {GUARDED_CLASS_EXPR} AS assigned_class, if(assigned_class = 'BENIGN', 'Normal', assigned_class) AS class_name,
    list_max({_ELIGIBLE_PROBS}) AS confidence, if(attack_prob >= 0.5, 'Attack', 'Normal') AS verdict,
    forest_score < {FOREST_THRESHOLD} AS anomalous"""
RESULT_COLUMNS = "class_name, confidence, verdict, attack_prob, forest_score, anomalous"

LOGGED_FLOWS_CTE = (
    f"logged AS (SELECT *, {DECISION_COLUMNS} FROM (SELECT DISTINCT * FROM score_log))"
)

REVIEWED_FLOWS_CTE = f"""{LOGGED_FLOWS_CTE}, truth AS (
    SELECT batch_id, row_no, true_label FROM analyst_reviews WHERE true_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, row_no ORDER BY labelled_at DESC, true_label) = 1
), reviewed AS (SELECT * FROM logged JOIN truth USING (batch_id, row_no)
)"""


def detector_flags_query(source: str) -> str:
    """Build a subquery with the detector score and anomaly flag for each flow and stored threshold."""
    return f"""(
        SELECT *, score < cut_score AS flagged
        FROM (SELECT *, unnest(['forest', 'lof']) AS detector, unnest([forest_score, lof_score]) AS score
              FROM {source})
        JOIN detector_cuts USING (detector))"""


def trim(text: str) -> str:
    return f"trim({text}, ' ' || chr(9))"


def normalize_whitespace(text: str) -> str:
    return rf"regexp_replace({trim(text)}, '[ \t]+', ' ', 'g')"


def is_missing(cell: str) -> str:
    return f"coalesce({trim(cell)}, '') IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')"


def number(cell: str) -> str:
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return f"if(regexp_full_match({trim(cell)}, '{pattern}', 'i'), try_cast({trim(cell)} AS DOUBLE), NULL)"


# Parse each file's header and numbered data rows. Requires a ``decoded`` (file, line_no, text) CTE.
CSV_FILES_CTE = rf"""lines AS (
    SELECT file, line_no, regexp_replace(text, '^\x{{FEFF}}|\r$', '', 'g') AS content,
           coalesce({trim("content")}, '') = '' AS is_blank
    FROM decoded
), filled AS (
    SELECT file, string_split(content, ',') AS cells,
           row_number() OVER (PARTITION BY file ORDER BY line_no) - 1 AS row_no
    FROM lines WHERE NOT is_blank
), headers AS (
    SELECT file, n_blank_lines, coalesce(cells, []) AS raw_names,
           list_transform(coalesce(cells, []), lambda name: {normalize_whitespace("name")}) AS names
    FROM (SELECT file, count(*) FILTER (is_blank) AS n_blank_lines FROM lines GROUP BY file)
    LEFT JOIN (SELECT * FROM filled WHERE row_no = 0) USING (file)
), data_rows AS (SELECT * FROM filled WHERE row_no > 0
)"""

SCORABLE_FLOWS_CTE = f"""vectors AS (
    SELECT flow_id AS id, {feature_list_expr()} AS features FROM flows
    WHERE {" AND ".join(f"isfinite({name})" for name in FEATURE_MEASURES)})"""

FOREST_SCORE = "-pow(2, -mean_path / 10.24477092)"

# Traverse every stored tree to find each feature vector's leaf. Requires a ``vectors`` (id, features) CTE.
LEAVES_CTE = f"""inputs AS MATERIALIZED (
    SELECT id, feature, x, (x - centre) / spread AS scaled
    FROM (SELECT id, unnest({FEATURE_NAMES}) AS feature, unnest(features::DOUBLE[]) AS x FROM vectors)
    JOIN model_features USING (feature)
), walk AS (
    SELECT id, unnest((SELECT list(node_id) FROM model_nodes WHERE node_depth = 0)) AS node_id FROM vectors
    UNION ALL
    SELECT id, if(if(model_name = 'forest', scaled, x) <= threshold, left_id, right_id)
    FROM (SELECT * FROM walk JOIN model_nodes USING (node_id) OFFSET 0) JOIN inputs USING (id, feature)
), leaves AS (
    SELECT * FROM walk
    JOIN (SELECT * REPLACE (max(class_name) OVER (PARTITION BY tree_no) AS class_name) FROM model_nodes) USING (node_id)
    WHERE leaf_value IS NOT NULL)"""

_ODDS = ", ".join(
    f"exp(sum(leaf_value) FILTER (class_name = '{name}'))" for name in CLASSES
)

# Score each feature vector with all three stored models. Requires a ``vectors`` CTE.
SCORED_CTE = f"""{LEAVES_CTE}, sums AS (
    SELECT id, [{_ODDS}] AS odds, 1 / (1 + exp(-sum(leaf_value) FILTER (model_name = 'binary'))) AS attack_prob,
           avg(leaf_value) FILTER (model_name = 'forest') AS mean_path
    FROM leaves GROUP BY id
), scored AS (
    SELECT *, {DECISION_COLUMNS}
    FROM (SELECT *, list_transform(odds, lambda own: own / list_sum(odds)) AS class_probs,
                 {FOREST_SCORE} AS forest_score
          FROM sums JOIN vectors USING (id)))"""
