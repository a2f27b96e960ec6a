-- DuckDB: the last logged state of the records that exist at the load time.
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
latest AS (
    SELECT DISTINCT ON (table_name, record_id) *
    FROM entries
    WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
        AND table_name IS NOT NULL AND record_id IS NOT NULL AND logged_at <= TIMESTAMP '2025-06-23'
    ORDER BY table_name, record_id, logged_at DESC, audit_id DESC
)
SELECT table_name, record_id, audit_id, new_data AS record_data, logged_at AS valid_from,
       user_name AS written_by
FROM latest WHERE operation <> 'DELETE'
