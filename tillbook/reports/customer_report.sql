-- DuckDB: completed orders of the last 90 days per customer name.
SELECT customer_name, count() AS total_orders, sum(total_amount) AS total_spent,
       avg(total_amount) AS avg_order, max(order_date) AS last_order
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status = 'completed' AND order_date > TIMESTAMP '2025-03-17'
GROUP BY ALL
ORDER BY total_spent DESC NULLS FIRST
