-- DuckDB: the summary after a refresh, whatever was stored before.
SELECT date_trunc('month', order_date)::TIMESTAMP AS month, count() AS order_count,
       sum(total_amount) AS total_sales, total_sales::DOUBLE / count(total_amount) AS avg_order_value,
       min(total_amount) AS min_order, max(total_amount) AS max_order
FROM shop_orders
WHERE status = 'completed'
GROUP BY ALL
