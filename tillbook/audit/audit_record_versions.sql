-- DuckDB: the versions of every audited record.
WITH documents AS (
    SELECT *,
           CASE WHEN json_type(TRY_CAST(old_data AS JSON)) = 'OBJECT' THEN old_data END AS old_object,
           CASE WHEN json_type(TRY_CAST(new_data AS JSON)) = 'OBJECT' THEN new_data END AS new_object
    FROM audit_log
),
entries AS (
    SELECT *, coalesce(
        CASE WHEN json_type(new_object, '$.id') LIKE '%INT' THEN TRY_CAST(new_object ->> 'id' AS BIGINT) END,
        CASE WHEN json_type(old_object, '$.id') LIKE '%INT' THEN TRY_CAST(old_object ->> 'id' AS BIGINT) END
    ) AS record_id
    FROM documents
),
history AS (
    SELECT audit_id, table_name, record_id,
           count() FILTER (operation <> 'DELETE') OVER record AS version_number,
           new_data AS record_data, logged_at AS valid_from, lead(logged_at) OVER record AS valid_to,
           coalesce(lead(operation) OVER record = 'DELETE', false) AS ended_by_delete, operation
    FROM entries
    WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND table_name IS NOT NULL AND record_id IS NOT NULL AND logged_at IS NOT NULL
    WINDOW record AS (PARTITION BY table_name, record_id ORDER BY logged_at, audit_id)
)
SELECT * EXCLUDE (operation) FROM history WHERE operation <> 'DELETE'
