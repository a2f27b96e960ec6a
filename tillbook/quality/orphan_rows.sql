-- DuckDB: the ids in orders and lines that their parent table lacks.
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name,
       order_id AS row_id, customer_id AS missing_id
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
UNION ALL
SELECT 'shop_order_items', 'order_id', order_item_id, order_id
FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'shop_order_items', 'product_id', order_item_id, product_id
FROM shop_order_items ANTI JOIN shop_products USING (product_id)
