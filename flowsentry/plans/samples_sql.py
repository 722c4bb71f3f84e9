"""DuckDB SQL equivalent of the only sampling job that involves no randomness."""

REPLICATE_LOAD_BATCH = """
WITH ordered AS (SELECT *, row_number() OVER (ORDER BY flow_id) - 1 AS place FROM flows),
positions AS (SELECT n, unnest(range((n // 50000 + 1) * 50000)) AS i FROM (SELECT count(*) AS n FROM flows) WHERE n > 0)
SELECT i + 1 AS row_no, i // n + 1 AS copy_no, flow_id, destination_port, flow_duration
FROM positions JOIN ordered ON place = i % n
"""
