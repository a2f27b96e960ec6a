-- DuckDB: the fields that each audited update changed.
WITH updates AS (
    SELECT audit_id, TRY_CAST(old_data AS JSON) AS old_object, TRY_CAST(new_data AS JSON) AS new_object
    FROM audit_log
    WHERE operation = 'UPDATE' AND json_type(old_object) = 'OBJECT' AND json_type(new_object) = 'OBJECT'
),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(old_object) || json_keys(new_object))) AS field_name
    FROM updates
),
compared AS (
    SELECT *, '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer,
           old_object ->> pointer AS old_value, new_object ->> pointer AS new_value,
           CASE WHEN NOT json_exists(old_object, pointer) THEN 'added'
                WHEN NOT json_exists(new_object, pointer) THEN 'removed'
                WHEN old_value IS DISTINCT FROM new_value THEN 'changed' END AS change_kind
    FROM fields
)
SELECT audit_id, field_name, change_kind, old_value, new_value
FROM compared WHERE change_kind IS NOT NULL
