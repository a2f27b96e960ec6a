-- DuckDB: the months whose summary the change feed alters.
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
),
paired AS (
    SELECT date_trunc('month', order_date)::TIMESTAMP AS month,
           nullif(count() FILTER (stage = 'stale'), 0) AS old_order_count,
           sum(total_amount) FILTER (stage = 'stale') AS old_total_sales,
           min(total_amount) FILTER (stage = 'stale') AS old_min,
           max(total_amount) FILTER (stage = 'stale') AS old_max,
           nullif(count() FILTER (stage = 'refreshed'), 0) AS order_count,
           sum(total_amount) FILTER (stage = 'refreshed') AS total_sales,
           min(total_amount) FILTER (stage = 'refreshed') AS min_order,
           max(total_amount) FILTER (stage = 'refreshed') AS max_order
    FROM stages WHERE status = 'completed'
    GROUP BY ALL
)
SELECT month,
       CASE WHEN old_order_count IS NULL THEN 'added' WHEN order_count IS NULL THEN 'removed'
            ELSE 'updated' END AS action,
       old_order_count, old_total_sales, order_count, total_sales, min_order, max_order
FROM paired
WHERE (old_order_count, old_total_sales, old_min, old_max)
    IS DISTINCT FROM (order_count, total_sales, min_order, max_order)
