-- DuckDB: the ten stored objects with the fewest scans.
SELECT object_id, schemaname, tablename, object_name, count(DISTINCT scan_id) AS scans,
       CASE WHEN abs(bytes) < 10240 THEN bytes || ' bytes'
            WHEN abs(round(bytes / 2 ^ 10)) < 10240 THEN round(bytes / 2 ^ 10)::BIGINT || ' kB'
            WHEN abs(round(bytes / 2 ^ 20)) < 10240 THEN round(bytes / 2 ^ 20)::BIGINT || ' MB'
            WHEN abs(round(bytes / 2 ^ 30)) < 10240 THEN round(bytes / 2 ^ 30)::BIGINT || ' GB'
            ELSE round(bytes / 2 ^ 40)::BIGINT || ' TB' END AS size
FROM (SELECT *, size_bytes AS bytes FROM stored_objects) LEFT JOIN object_scans USING (object_id)
WHERE object_kind <> 'view'
GROUP BY ALL
ORDER BY scans, object_id
LIMIT 10
