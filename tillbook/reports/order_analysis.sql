-- DuckDB: completed orders with their lines, buyer and earlier orders.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST) AS place
    FROM shop_orders
)
SELECT order_id, customer_id, total_amount, count(order_item_id) AS item_count,
       sum(quantity)::BIGINT AS total_items, customer_name,
       if(order_date IS NULL, 0, place - 1) AS previous_orders
FROM ranked
LEFT JOIN shop_order_items USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
WHERE status = 'completed'
GROUP BY ALL
