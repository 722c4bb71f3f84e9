"""DuckDB reference query for scoring flows with the stored forest."""

from flowsentry.plans.common_sql import FOREST_SCORE, LEAVES_CTE, SCORABLE_FLOWS_CTE

STORED_FOREST_SCORES = f"""
WITH RECURSIVE {SCORABLE_FLOWS_CTE}, {LEAVES_CTE}, scored AS (
    SELECT id AS flow_id, avg(leaf_value) AS mean_path, {FOREST_SCORE} AS forest_score
    FROM leaves WHERE model_name = 'forest' GROUP BY id)
SELECT *, (SELECT min(budget_pct) FROM detector_cuts WHERE detector = 'forest' AND forest_score < cut_score)
              AS strictest_budget
FROM scored
"""
