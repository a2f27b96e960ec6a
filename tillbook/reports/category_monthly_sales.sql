-- DuckDB: completed sales by category and month, with subtotals.
SELECT ['category_month', 'category', 'month', 'all'][grouping(category, month) + 1] AS grain,
       category, month, sum(quantity)::BIGINT AS units,
       round(coalesce(sum(quantity::DECIMAL(20, 0) * unit_price * (100 - discount) * 0.01), 0), 2) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, date_trunc('month', order_date)::TIMESTAMP AS month FROM shop_orders)
JOIN shop_order_items USING (order_id)
JOIN shop_products USING (product_id)
WHERE status = 'completed' AND month IS NOT NULL
GROUP BY CUBE (category, month)
HAVING count() > 0
