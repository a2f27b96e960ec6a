-- DuckDB: each audited record's gaps, and its last entry against the live row.
WITH documents AS (
    SELECT *,
           CASE WHEN json_type(TRY_CAST(old_data AS JSON)) = 'OBJECT' THEN old_data END AS old_object,
           CASE WHEN json_type(TRY_CAST(new_data AS JSON)) = 'OBJECT' THEN new_data END AS new_object
    FROM audit_log
    WHERE operation IN ('INSERT', 'UPDATE', 'DELETE') AND table_name IN ('orders', 'customers')
        AND logged_at IS NOT NULL
),
entries AS (
    SELECT *, coalesce(
        CASE WHEN json_type(new_object, '$.id') LIKE '%INT' THEN TRY_CAST(new_object ->> 'id' AS BIGINT) END,
        CASE WHEN json_type(old_object, '$.id') LIKE '%INT' THEN TRY_CAST(old_object ->> 'id' AS BIGINT) END
    ) AS record_id,
    to_json([[name, old_object ->> name] FOR name IN list_sort(json_keys(old_object))]) AS old_fields,
    to_json([[name, new_object ->> name] FOR name IN list_sort(json_keys(new_object))]) AS new_fields
    FROM documents
),
ordered AS (
    SELECT *, old_fields <> lag(new_fields) OVER record AS is_gap, lead(audit_id) OVER record IS NULL AS is_last
    FROM entries WHERE record_id IS NOT NULL
    WINDOW record AS (PARTITION BY table_name, record_id ORDER BY logged_at, audit_id)
),
trails AS (
    SELECT *, count() FILTER (is_gap) OVER (PARTITION BY table_name, record_id) AS gap_count
    FROM ordered QUALIFY is_last
),
live AS (
    SELECT 'orders' AS table_name, order_id AS record_id, to_json(struct_pack(
        status, total_amount := total_amount::VARCHAR, shipping_address, billing_address,
        payment_method, shipping_method, notes)) AS live_row
    FROM shop_orders
    UNION ALL
    SELECT 'customers', customer_id,
           to_json(struct_pack(customer_name, email, phone, address, city, state, zip_code, country))
    FROM shop_customers
),
compared AS (
    SELECT *, [
        name FOR name IN list_sort(json_keys(live_row))
        IF json_type(new_object, '$.' || name) IN ('VARCHAR', 'NULL')
            AND (new_object ->> name) IS DISTINCT FROM (live_row ->> name)
    ] AS contradicted
    FROM trails LEFT JOIN live USING (table_name, record_id)
)
SELECT table_name, record_id, audit_id AS last_audit_id, gap_count,
       CASE WHEN operation = 'DELETE' THEN if(live_row IS NULL, 'agrees', 'undeleted')
            WHEN live_row IS NULL THEN 'missing'
            WHEN len(contradicted) > 0 THEN 'differs'
            ELSE 'agrees' END AS verdict,
       if(verdict = 'differs', array_to_string(contradicted, ','), NULL) AS differing_fields
FROM compared
