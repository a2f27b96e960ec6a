-- DuckDB: what depends on each table through any chain.
WITH RECURSIVE edges AS (
    SELECT needed.object_id AS node, dependent.object_id AS next
    FROM (SELECT object_id, unnest(depends_on) AS name FROM stored_objects) AS dependent
    JOIN stored_objects AS needed ON name = schemaname || '.' || object_name
),
reach (root, node, distance) USING KEY (root, node) AS (
    SELECT object_id, object_id, 0 FROM stored_objects WHERE object_kind = 'table'
    UNION ALL
    SELECT root, next, distance + 1
    FROM reach JOIN edges USING (node)
    WHERE NOT EXISTS (FROM recurring.reach AS seen WHERE seen.root = reach.root AND seen.node = next)
)
SELECT root AS object_id, count() - 1 AS dependent_count,
       count() FILTER (object_kind IN ('view', 'summary')) AS view_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS freed_bytes, max(distance) AS max_distance
FROM reach JOIN stored_objects ON node = stored_objects.object_id
GROUP BY root
