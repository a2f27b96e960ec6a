-- DuckDB: size, live and dead rows per table, largest first.
WITH sums AS (
    SELECT schemaname, tablename, coalesce(sum(size_bytes), 0)::BIGINT AS bytes,
           coalesce(sum(live_rows), 0) AS live, coalesce(sum(dead_rows), 0) AS dead
    FROM stored_objects WHERE tablename IS NOT NULL
    GROUP BY ALL
)
SELECT schemaname, tablename, bytes AS size_bytes,
       CASE WHEN abs(bytes) < 10240 THEN bytes || ' bytes'
            WHEN abs(round(bytes / 2 ^ 10)) < 10240 THEN round(bytes / 2 ^ 10)::BIGINT || ' kB'
            WHEN abs(round(bytes / 2 ^ 20)) < 10240 THEN round(bytes / 2 ^ 20)::BIGINT || ' MB'
            WHEN abs(round(bytes / 2 ^ 30)) < 10240 THEN round(bytes / 2 ^ 30)::BIGINT || ' GB'
            ELSE round(bytes / 2 ^ 40)::BIGINT || ' TB' END AS size,
       live::BIGINT AS live_tuples, dead::BIGINT AS dead_tuples,
       if(live > 0, (20000 * dead + sign(dead) * live) // (2 * live), 0) * 0.01 AS dead_percentage
FROM sums
ORDER BY bytes DESC, schemaname, tablename
