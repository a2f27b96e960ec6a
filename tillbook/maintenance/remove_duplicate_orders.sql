-- DuckDB: the orders that repeat a lower one, with their line counts.
WITH repeats AS (
    SELECT order_id, customer_id,
           min(order_id) OVER (PARTITION BY customer_id, order_date, total_amount) AS kept_order_id
    FROM shop_orders
    WHERE order_date IS NOT NULL AND total_amount IS NOT NULL
    QUALIFY order_id > kept_order_id
)
SELECT order_id, kept_order_id, customer_id, count(order_item_id) AS lines_removed
FROM repeats LEFT JOIN shop_order_items USING (order_id)
GROUP BY ALL
