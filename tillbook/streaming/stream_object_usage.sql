-- DuckDB: each object's scans and last read once all scans have arrived.
SELECT object_id, schemaname, object_name, count(DISTINCT scan_id) AS scans,
       max(scanned_at) AS last_scanned_at
FROM stored_objects LEFT JOIN object_scans USING (object_id)
GROUP BY ALL
