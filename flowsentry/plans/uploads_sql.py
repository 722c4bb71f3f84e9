"""DuckDB SQL equivalents of the upload jobs."""

from flowsentry.plans.common_sql import (
    CSV_FILES_CTE,
    RESULT_COLUMNS,
    SCORED_CTE,
    feature_list_expr,
    is_missing,
    number,
    string_list_literal,
    normalize_whitespace,
    trim,
)
from flowsentry.schema import FEATURE_MEASURES

_MEASURE_ORDER = f"list_position({string_list_literal(FEATURE_MEASURES)}, measure)"

_UPLOADS_CTE = f"""decoded AS (SELECT upload_id AS file, line_no, line_text AS text FROM upload_lines), {CSV_FILES_CTE},
required AS (
    SELECT DISTINCT field_name AS measure, {normalize_whitespace("raw_name")} AS name, {_MEASURE_ORDER} AS feature_no FROM raw_layout
    WHERE feature_no IS NOT NULL
), files AS (
    SELECT *, list_filter(needed, lambda name: name NOT IN names) AS absent,
           CASE WHEN len(names) = 0 THEN 'empty' WHEN widest > len(names) THEN 'unreadable'
                WHEN n_rows = 0 THEN 'no_rows' WHEN len(absent) > 0 THEN 'missing_columns' END AS blocker
    FROM (SELECT file, names, count(row_no) AS n_rows, max(len(cells)) AS widest,
                 (SELECT list(name ORDER BY feature_no) FROM required) AS needed
          FROM headers LEFT JOIN data_rows USING (file) GROUP BY file, names)
), checked_cells AS (
    SELECT file, row_no, measure, feature_no, cells[place] AS cell, {number("cell")} AS x,
           CASE WHEN {is_missing("cell")} THEN 'missing' WHEN x IS NULL THEN 'text' WHEN isinf(x) THEN 'infinite' END
               AS problem
    FROM (SELECT file, name, list_position(names, name) AS place
          FROM (SELECT *, unnest(needed) AS name FROM files WHERE blocker IS NULL))
    JOIN required USING (name) JOIN data_rows USING (file)
), checked_rows AS (
    SELECT file, row_no, count(problem) = 0 AS is_valid, count(*) FILTER (problem = 'text') AS n_text,
           list(x ORDER BY feature_no) AS xs
    FROM checked_cells GROUP BY file, row_no
), summaries AS (
    SELECT files.*, count(*) FILTER (is_valid) AS rows_valid, count(*) FILTER (NOT is_valid) AS rows_excluded,
           coalesce(sum(n_text), 0)::BIGINT AS text_cells,
           coalesce(list(row_no ORDER BY row_no) FILTER (NOT is_valid), [])[:10] AS excluded_examples
    FROM files LEFT JOIN checked_rows USING (file) GROUP BY ALL)"""

VALIDATE_UPLOADS = f"""
WITH {_UPLOADS_CTE}
SELECT file AS upload_id, coalesce(blocker, if(rows_valid = 0, 'no_valid_rows', 'ok')) AS status,
       if(status = 'unreadable', 0, n_rows) AS rows_read, if(status = 'missing_columns', len(absent), 0) AS n_missing,
       if(status = 'missing_columns', absent[:8], []) AS missing_examples,
       rows_valid, rows_excluded, text_cells, excluded_examples
FROM summaries
"""

UPLOAD_FINDINGS = f"""
WITH {_UPLOADS_CTE}, candidates(file, place, finding, severity, amount, is_count) AS (
    SELECT file, 1, blocker, 'error', 0, false FROM summaries WHERE blocker IN ('empty', 'unreadable', 'no_rows')
    UNION ALL SELECT file, 2, 'valid', 'ok', rows_valid, true FROM summaries
    UNION ALL SELECT file, 3, 'repeated_column', 'info', len(names) - len(list_distinct(names)), true FROM summaries
    UNION ALL SELECT file, 4, 'label_ignored', 'info', 1, false FROM summaries WHERE 'Label' IN names
    UNION ALL SELECT file, 5, 'missing_columns', 'error', len(absent), true FROM summaries
    UNION ALL SELECT file, 6, 'extra_columns', 'info',
                     len(list_filter(list_distinct(names), lambda name: name <> 'Label' AND name NOT IN needed)), true
              FROM summaries
    UNION ALL SELECT file, 7, 'text_values', 'warning', text_cells, true FROM summaries
    UNION ALL SELECT file, 8, 'rows_excluded', 'warning', rows_excluded, true FROM summaries
    UNION ALL SELECT file, 9, 'no_valid_rows', 'error', 0, false FROM summaries WHERE rows_valid = 0)
SELECT file AS upload_id, row_number() OVER (PARTITION BY file ORDER BY place)::INT AS finding_no,
       finding, severity, amount
FROM candidates WHERE amount > 0 OR NOT is_count
QUALIFY place <= coalesce(min(place) FILTER (severity = 'error') OVER (PARTITION BY file), place)
"""

UPLOAD_BAD_CELLS = f"""
WITH {_UPLOADS_CTE}
SELECT file AS upload_id, row_no, measure, problem, coalesce({trim("cell")}, '') AS cell_text
FROM checked_cells WHERE problem IS NOT NULL
"""

_SCORED_UPLOADS_CTE = f"""RECURSIVE {_UPLOADS_CTE}, vectors AS (
    SELECT row_number() OVER (ORDER BY file, row_no) AS id, file AS upload_id, row_no,
           {feature_list_expr(lambda name: f"xs[{FEATURE_MEASURES.index(name) + 1}]")} AS features
    FROM checked_rows WHERE is_valid
), {SCORED_CTE}"""

SCORE_UPLOADS = (
    f"WITH {_SCORED_UPLOADS_CTE} SELECT upload_id, row_no, {RESULT_COLUMNS} FROM scored"
)

TRIAGE_UPLOADS = f"""
WITH {_SCORED_UPLOADS_CTE}, alerts AS MATERIALIZED (
    SELECT upload_id, row_no, {RESULT_COLUMNS} FROM scored WHERE assigned_class <> 'BENIGN')
SELECT 'all' AS filter_name, * FROM alerts
UNION ALL
SELECT 'sure_quiet', * FROM alerts WHERE class_name IN ('DoS Hulk', 'PortScan') AND confidence >= 0.9 AND NOT anomalous
UNION ALL
SELECT 'odd', * REPLACE (true AS anomalous) FROM alerts
WHERE forest_score < (SELECT cut_score FROM detector_cuts WHERE detector = 'forest' AND budget_pct = 2)
"""
