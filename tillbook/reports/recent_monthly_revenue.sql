-- DuckDB: orders and revenue per month over the last 90 days.
SELECT date_trunc('month', order_date)::TIMESTAMP AS month, count() AS orders,
       sum(total_amount) AS revenue
FROM shop_orders
WHERE order_date > TIMESTAMP '2025-03-17'
GROUP BY ALL
