-- DuckDB: audit entries and records per month, table, operation and user.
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
)
SELECT date_trunc('month', logged_at)::TIMESTAMP AS month, table_name, operation, user_name,
       count() AS entry_count, count(DISTINCT record_id) AS record_count
FROM entries
GROUP BY ALL
