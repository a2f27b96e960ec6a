-- DuckDB: each shop table's columns and rows, and how many take part in the best-seller join.
WITH sold AS (
    SELECT order_item_id, order_id, product_id, customer_id
    FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
    WHERE order_date > TIMESTAMP '2025-05-16'
)
SELECT 'customers' AS table_name,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE shop_customers)) AS column_names,
       count() AS row_count,
       count() FILTER (customer_id IN (SELECT customer_id FROM sold)) AS joined_rows
FROM shop_customers
UNION ALL
SELECT 'products', (SELECT string_agg(column_name, ',') FROM (DESCRIBE shop_products)), count(),
       (SELECT count(DISTINCT product_id) FROM sold)
FROM shop_products
UNION ALL
SELECT 'orders', (SELECT string_agg(column_name, ',') FROM (DESCRIBE shop_orders)), count(),
       (SELECT count(DISTINCT order_id) FROM sold)
FROM shop_orders
UNION ALL
SELECT 'order_items', (SELECT string_agg(column_name, ',') FROM (DESCRIBE shop_order_items)), count(),
       (SELECT count() FROM sold)
FROM shop_order_items
