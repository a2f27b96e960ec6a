-- DuckDB: the orders once all changes have arrived.
WITH deciding AS (
    SELECT DISTINCT ON (order_id) *
    FROM order_changes
    WHERE operation = 'DELETE' OR customer_id IS NOT NULL
    ORDER BY order_id, changed_at DESC, change_id DESC
),
merged AS (
    SELECT order_id, customer_id, order_date, status, total_amount, change_id AS last_change_id
    FROM deciding WHERE operation <> 'DELETE'
    UNION ALL
    SELECT order_id, customer_id, order_date, status, total_amount, NULL
    FROM shop_orders ANTI JOIN deciding USING (order_id)
)
SELECT * FROM merged
