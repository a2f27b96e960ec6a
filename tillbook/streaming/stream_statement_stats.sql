-- DuckDB: hourly figures per statement once all runs have arrived.
WITH runs AS (
    SELECT DISTINCT * FROM statement_log
    WHERE exec_ms IS NOT NULL AND NOT regexp_matches(query_text, '(?s)pg.stat')
)
SELECT date_trunc('hour', started_at) AS hour_start, query_text, count() AS calls,
       sum(exec_ms) AS total_ms, avg(exec_ms) AS avg_ms, max(exec_ms) AS max_ms
FROM runs
GROUP BY ALL
