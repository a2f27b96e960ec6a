-- DuckDB: scans, statement time and unused indexes per table.
WITH reads AS (
    SELECT DISTINCT schemaname, tablename, scan_id, statement_id
    FROM stored_objects LEFT JOIN object_scans USING (object_id)
    WHERE tablename IS NOT NULL
),
counts AS (SELECT schemaname, tablename, count(scan_id) AS scans FROM reads GROUP BY ALL),
times AS (
    SELECT schemaname, tablename, count() AS runs, sum(exec_ms) AS ms
    FROM (
        SELECT DISTINCT schemaname, tablename, statement_id, exec_ms
        FROM reads JOIN statement_log USING (statement_id)
    )
    GROUP BY ALL
),
idle AS (
    SELECT schemaname, tablename, count() AS indexes, sum(size_bytes)::BIGINT AS bytes
    FROM stored_objects ANTI JOIN object_scans USING (object_id)
    WHERE object_kind = 'index' AND NOT (length(object_name) >= 5 AND ends_with(object_name, 'pkey'))
    GROUP BY ALL
)
SELECT counts.*, coalesce(runs, 0) AS statement_runs, coalesce(ms, 0) AS total_ms,
       coalesce(indexes, 0) AS unused_indexes, coalesce(bytes, 0) AS unused_index_bytes
FROM counts LEFT JOIN times USING (schemaname, tablename) LEFT JOIN idle USING (schemaname, tablename)
