-- DuckDB: the total size of all stored objects.
SELECT bytes AS size_bytes,
       CASE WHEN abs(bytes) < 10240 THEN bytes || ' bytes'
            WHEN abs(round(bytes / 2 ^ 10)) < 10240 THEN round(bytes / 2 ^ 10)::BIGINT || ' kB'
            WHEN abs(round(bytes / 2 ^ 20)) < 10240 THEN round(bytes / 2 ^ 20)::BIGINT || ' MB'
            WHEN abs(round(bytes / 2 ^ 30)) < 10240 THEN round(bytes / 2 ^ 30)::BIGINT || ' GB'
            ELSE round(bytes / 2 ^ 40)::BIGINT || ' TB' END AS size
FROM (SELECT coalesce(sum(size_bytes), 0)::BIGINT AS bytes FROM stored_objects)
