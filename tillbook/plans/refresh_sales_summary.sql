-- DuckDB: the monthly summary before and after the change feed.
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
),
stages AS (
    SELECT 'stale' AS stage, order_date, status, total_amount FROM shop_orders
    UNION ALL
    SELECT 'refreshed', order_date, status, total_amount FROM merged
)
SELECT stage, date_trunc('month', order_date)::TIMESTAMP AS month, count() AS order_count,
       sum(total_amount) AS total_sales, total_sales::DOUBLE / count(total_amount) AS avg_order_value,
       min(total_amount) AS min_order, max(total_amount) AS max_order
FROM stages
WHERE status = 'completed'
GROUP BY ALL
