-- DuckDB: the number of customers, orders and products.
SELECT 'customers' AS table_name, count() AS row_count FROM shop_customers
UNION ALL SELECT 'orders', count() FROM shop_orders
UNION ALL SELECT 'products', count() FROM shop_products
