-- DuckDB: order counts of the first 100 customer names.
SELECT customer_name, count(order_id) AS order_count
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY ALL
ORDER BY customer_name
LIMIT 100
