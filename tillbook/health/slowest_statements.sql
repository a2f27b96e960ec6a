-- DuckDB: the five statements with the highest mean time.
WITH runs AS (
    SELECT DISTINCT * FROM statement_log
    WHERE exec_ms IS NOT NULL AND NOT regexp_matches(query_text, '(?s)pg.stat')
),
texts AS (
    SELECT query_text, count() AS calls, sum(exec_ms) AS total, (total * 1000)::HUGEINT AS micros
    FROM runs GROUP BY query_text
)
SELECT query_text[:60] AS query_preview, calls,
       ((micros + sign(micros) * 5 * calls) // (10 * calls)) * 0.01 AS avg_ms,
       round(total, 2) AS total_ms
FROM texts
ORDER BY micros / calls DESC, query_text
LIMIT 5
