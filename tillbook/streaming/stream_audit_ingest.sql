-- DuckDB: the outcome of every audit entry.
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
SELECT audit_id,
       CASE WHEN length(table_name) > 100 OR length(user_name) > 100 OR length(operation) > 50
                THEN 'too_long'
            WHEN old_data IS DISTINCT FROM old_object OR new_data IS DISTINCT FROM new_object
                THEN 'bad_document'
            ELSE 'stored' END AS outcome,
       table_name, operation, logged_at, if(outcome = 'stored', record_id, NULL) AS record_id
FROM entries
