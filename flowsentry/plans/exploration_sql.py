"""DuckDB reference queries for the exploration jobs."""

from flowsentry.plans.common_sql import (
    CLEAN_FLOWS_CTE,
    NORMALIZED_FLOWS_CTE,
    FEATURE_NAMES,
    IS_COMPLETE,
    MEASURE_COLUMNS,
    label_to_class_expr,
    string_list_literal,
)
from flowsentry.schema import FEATURE_MEASURES, INDICATORS, MEASURES


def _cells(source: str) -> str:
    return f"""cells AS (
        SELECT flow_id, source_file, label, unnest({string_list_literal(MEASURES)}) AS measure,
               unnest([{", ".join(f"{name}::DOUBLE" for name in MEASURES)}]) AS x
        FROM {source})"""


def _correlation_pairs_query(source: str) -> str:
    return f"""
        SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n_rows, corr(a.x, b.x) AS pearson_r,
               abs(corr(a.x, b.x)) > 0.95 AS redundant
        FROM {source} a JOIN {source} b ON a.flow_id = b.flow_id AND a.measure < b.measure
        WHERE isfinite(a.x) AND isfinite(b.x)
        GROUP BY a.measure, b.measure HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)"""


_QUALITY_ISSUES_CTE = f"""{_cells("flows")}, problems AS (
    SELECT source_file, measure AS column_name, 'infinite' AS problem FROM cells WHERE isinf(x)
    UNION ALL SELECT source_file, measure, 'missing' FROM cells WHERE x IS NULL OR isnan(x)
    UNION ALL SELECT source_file, measure, 'negative' FROM cells WHERE x < 0
    UNION ALL SELECT source_file, 'label', 'missing' FROM flows WHERE label IS NULL)"""

CLASS_DISTRIBUTION = """
SELECT label, count(*) AS n_flows, 100 * count(*) / sum(count(*)) OVER () AS pct,
       sum(count(*)) OVER () / count(*) AS one_in, max(count(*)) OVER () / count(*) AS times_rarer,
       (SELECT 100 * avg((label <> 'BENIGN')::INT) FROM flows) AS attack_pct
FROM flows WHERE label IS NOT NULL GROUP BY label
"""

LABEL_SECTION_CROSSTAB = """
WITH labelled AS (SELECT split_part(source_file, '.', 1) AS day_section, * FROM flows WHERE label IS NOT NULL),
grid AS (SELECT day_section, unnest((SELECT list(DISTINCT label) FROM labelled)) AS label
         FROM (SELECT DISTINCT day_section FROM labelled))
SELECT day_section, label, count(flow_id) AS n_flows, count(DISTINCT source_file) AS n_files,
       count(min(flow_id)) OVER (PARTITION BY label) AS label_sections
FROM grid LEFT JOIN labelled USING (day_section, label) GROUP BY day_section, label
"""

COLUMN_QUALITY_PROFILE = f"""
WITH {_QUALITY_ISSUES_CTE}
SELECT column_name, count(*) FILTER (problem = 'infinite') AS n_infinite,
       count(*) FILTER (problem = 'missing') AS n_missing, count(*) FILTER (problem = 'negative') AS n_negative,
       100 * (n_infinite + n_missing) / (SELECT count(*) FROM flows) AS unusable_pct
FROM problems GROUP BY column_name
"""

FILE_QUALITY_SUMMARY = f"""
WITH {NORMALIZED_FLOWS_CTE}, {_QUALITY_ISSUES_CTE},
scoped AS (SELECT unnest([source_file, 'ALL FILES']) AS scope, * EXCLUDE (flow_id, source_file) FROM comparable),
sizes AS (SELECT scope, count(*) AS n_rows, count(*) FILTER (NOT ({IS_COMPLETE})) AS spoiled_rows
          FROM scoped GROUP BY 1),
distincts AS (SELECT scope, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM scoped) GROUP BY 1)
SELECT scope AS source_file, n_rows, count(*) FILTER (problem = 'infinite') AS infinite_cells,
       count(*) FILTER (problem = 'missing') AS missing_cells, count(*) FILTER (problem = 'negative') AS negative_cells,
       spoiled_rows, n_rows - n_distinct AS duplicate_rows
FROM sizes JOIN distincts USING (scope)
LEFT JOIN (SELECT unnest([source_file, 'ALL FILES']) AS scope, problem FROM problems) USING (scope)
GROUP BY scope, n_rows, spoiled_rows, n_distinct
"""

FILE_WORST_COLUMNS = f"""
WITH {_QUALITY_ISSUES_CTE}
SELECT source_file, problem,
       row_number() OVER (PARTITION BY source_file, problem ORDER BY count(*) DESC, column_name)::INT AS rank_no,
       column_name, count(*) AS n_cells, greatest(count(*) OVER (PARTITION BY source_file, problem) - 5, 0) AS n_more
FROM problems GROUP BY source_file, problem, column_name QUALIFY rank_no <= 5
"""

NEGATIVE_VALUE_CENSUS = f"""
WITH {_cells("flows")}
SELECT measure, count(*) AS n_negative, count(*) FILTER (x = -1) AS n_minus_one, count(DISTINCT x) AS n_distinct,
       count(DISTINCT source_file) AS n_files, list_sort(list(DISTINCT x))[:5] AS lowest_values,
       bool_and(x = -1) AS only_code
FROM cells WHERE x < 0 GROUP BY measure
"""

DESCRIBE_MEASURES = f"""
WITH {_cells("flows")}
SELECT measure, count(finite) AS n_finite, favg(finite) AS mean_value, stddev_samp(finite) AS sd_value,
       min(finite) AS min_value, median(finite) AS median_value, max(finite) AS max_value,
       count(DISTINCT x + 0) FILTER (NOT isnan(x)) <= 1 AS is_constant
FROM (SELECT unnest({string_list_literal(MEASURES)}) AS measure)
LEFT JOIN (SELECT *, if(isfinite(x), x, NULL) AS finite FROM cells) USING (measure) GROUP BY measure
"""

NORMAL_ATTACK_BOX_STATS = f"""
WITH {_cells("flows")}, logs AS (
    SELECT measure, if(label = 'BENIGN', 'Normal', 'Attack') AS traffic, ln(1 + greatest(x, 0)) AS v FROM cells
    WHERE label IS NOT NULL AND isfinite(x)
      AND measure IN ('flow_duration', 'flow_iat_mean', 'packet_length_mean', 'total_fwd_packets')
), boxes AS (
    SELECT measure, traffic, count(*) AS n_values, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
           quantile_cont(v, 0.75) AS q3
    FROM logs GROUP BY measure, traffic)
SELECT measure, traffic, n_values, q1, q2, q3,
       least(q1, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS whisker_low,
       greatest(q3, max(v) FILTER (v <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS whisker_high
FROM boxes JOIN logs USING (measure, traffic) GROUP BY measure, traffic, n_values, q1, q2, q3
"""

DUPLICATE_IMPACT = f"""
WITH {NORMALIZED_FLOWS_CTE}
SELECT label, sum(n)::BIGINT AS n_flows, count(*) AS n_distinct, 100 * (sum(n) - count(*)) / sum(n) AS lost_pct,
       max(n) AS largest_group
FROM (SELECT label, count(*) AS n FROM comparable WHERE label IS NOT NULL GROUP BY label, {MEASURE_COLUMNS})
GROUP BY label
"""

LEAKAGE_CHECK = f"""
WITH {NORMALIZED_FLOWS_CTE}
SELECT source_file, count(*) AS n_rows, count(*) FILTER (whole > 1) AS n_shared,
       count(*) FILTER (partly > 1) AS n_shared_features, 100 * n_shared / n_rows AS shared_pct
FROM (SELECT source_file, count(DISTINCT source_file) OVER (PARTITION BY {MEASURE_COLUMNS}, label) AS whole,
             count(DISTINCT source_file) OVER (PARTITION BY {", ".join(FEATURE_MEASURES)}) AS partly
      FROM comparable)
GROUP BY source_file
"""

LABEL_CONFLICTS = f"""
WITH {NORMALIZED_FLOWS_CTE}, patterns AS (
    SELECT pattern, label, count(*) AS n, min(flow_id) AS first_id
    FROM (SELECT *, min(flow_id) OVER (PARTITION BY {MEASURE_COLUMNS}) AS pattern FROM comparable) GROUP BY ALL)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_patterns, sum(a.n)::BIGINT AS rows_a,
       sum(b.n)::BIGINT AS rows_b, min(least(a.first_id, b.first_id)) AS first_flow_id
FROM patterns a JOIN patterns b ON a.pattern = b.pattern AND a.label < b.label GROUP BY a.label, b.label
"""

MAJORITY_BASELINE = f"""
WITH {CLEAN_FLOWS_CTE}, sizes AS (
    SELECT 'binary' AS task, if(label = 'BENIGN', 'Normal', 'Attack') AS name, count(*) AS n FROM clean GROUP BY ALL
    UNION ALL SELECT 'multiclass', {label_to_class_expr("label")}, count(*) FROM clean GROUP BY ALL)
SELECT task, sum(n)::BIGINT AS n_flows, count(*) AS n_classes, first(name ORDER BY n DESC, name) AS majority_class,
       max(n) / sum(n) AS accuracy, 2 * max(n) / (max(n) + sum(n)) / count(*) AS macro_f1
FROM sizes WHERE name IS NOT NULL GROUP BY task
"""

RAW_CORRELATION_PAIRS = f"WITH {_cells('flows')} {_correlation_pairs_query('cells')}"

CORRELATION_BLOCKS = f"""
WITH RECURSIVE {CLEAN_FLOWS_CTE}, {_cells("clean")}, variables AS (
    SELECT flow_id, measure, if(measure IN {string_list_literal(INDICATORS)} AND x = -1, 0, x) AS x FROM cells
    UNION ALL SELECT flow_id, measure || '_na', (x = -1)::DOUBLE FROM cells WHERE measure IN {string_list_literal(INDICATORS)}
), pairs AS MATERIALIZED ({_correlation_pairs_query("variables")}
), links AS (
    SELECT unnest([measure_a, measure_b]) AS here, unnest([measure_b, measure_a]) AS there FROM pairs WHERE redundant
), reach AS (SELECT here, there FROM links UNION SELECT r.here, l.there FROM reach r JOIN links l ON r.there = l.here
), blocks AS (SELECT DISTINCT list(there ORDER BY there) AS members FROM reach GROUP BY here)
SELECT members[1] AS first_member, members, count(*) FILTER (redundant) AS n_links, min(abs(pearson_r)) AS min_abs_r,
       max(abs(pearson_r)) AS max_abs_r, len(list_intersect(members, {FEATURE_NAMES})) AS n_features
FROM blocks JOIN pairs ON list_has_all(members, [measure_a, measure_b]) GROUP BY members
"""
