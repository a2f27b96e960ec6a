-- DuckDB: monthly units and buyers per product once all rows have arrived.
SELECT product_id, date_trunc('month', order_date)::TIMESTAMP AS month, product_name,
       sum(quantity)::BIGINT AS total_sold, count(DISTINCT customer_id) AS unique_customers
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
