-- DuckDB: each statement's mean time before and in the last week.
WITH runs AS (
    SELECT DISTINCT * FROM statement_log
    WHERE exec_ms IS NOT NULL AND NOT regexp_matches(query_text, '(?s)pg.stat')
)
SELECT query_text, count() FILTER (early) AS calls_before, count() FILTER (NOT early) AS calls_after,
       avg(exec_ms) FILTER (early) AS avg_ms_before, avg(exec_ms) FILTER (NOT early) AS avg_ms_after,
       avg_ms_after / nullif(avg_ms_before, 0) AS slowdown
FROM (SELECT *, started_at < TIMESTAMP '2025-06-09' AS early FROM runs)
GROUP BY query_text
HAVING calls_before > 0 AND calls_after > 0
