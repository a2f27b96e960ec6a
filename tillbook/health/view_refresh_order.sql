-- DuckDB: each view's wave. A walk longer than the number of views has met a cycle.
WITH RECURSIVE derived AS (FROM stored_objects WHERE object_kind IN ('view', 'summary')),
edges AS (
    SELECT needed.object_id AS node, dependent.object_id AS next
    FROM (SELECT object_id, unnest(depends_on) AS name FROM derived) AS dependent
    JOIN derived AS needed ON name = schemaname || '.' || object_name
),
walks AS (
    SELECT object_id AS node, 1 AS steps FROM derived
    UNION
    SELECT next, steps + 1 FROM walks JOIN edges USING (node)
    WHERE steps <= (SELECT count() FROM derived)
),
longest AS (
    SELECT node AS object_id, max(steps) AS most, most > (SELECT count() FROM derived) AS blocked
    FROM walks GROUP BY node
)
SELECT object_id, schemaname, object_name, if(blocked, NULL, most) AS wave, blocked
FROM derived JOIN longest USING (object_id)
