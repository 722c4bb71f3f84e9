"""DuckDB reference query for the raw export's control totals."""

from flowsentry.plans.common_sql import CLEAN_FLOWS_CTE

EXPORT_RAW_LAYOUT = f"""
WITH {CLEAN_FLOWS_CTE}
SELECT source_file, count(*) AS n_rows, count(*) FILTER (init_win_bytes_forward = -1) AS n_forward_na,
       count(*) FILTER (init_win_bytes_backward = -1) AS n_backward_na, sum(flow_duration)::BIGINT AS duration_sum,
       sum(fwd_header_length)::BIGINT AS header_copy_sum, max(flow_bytes_s)::DOUBLE AS max_bytes_s
FROM clean GROUP BY source_file
"""
