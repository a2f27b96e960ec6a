-- DuckDB: how many rows of the shop tables break each rule.
WITH rules AS (
    SELECT 'shop_customers' AS table_name, unnest([
        ('primary_key', 'customer_id', count() - count(DISTINCT customer_id)),
        ('unique', 'email', count(email) - count(DISTINCT email)),
        ('not_null', 'customer_name', count() - count(customer_name)),
        ('not_null', 'email', count() - count(email)),
        ('max_length', 'customer_name', count() FILTER (length(customer_name) > 255)),
        ('max_length', 'email', count() FILTER (length(email) > 255)),
        ('max_length', 'phone', count() FILTER (length(phone) > 50)),
        ('max_length', 'city', count() FILTER (length(city) > 100)),
        ('max_length', 'state', count() FILTER (length(state) > 50)),
        ('max_length', 'zip_code', count() FILTER (length(zip_code) > 20)),
        ('max_length', 'country', count() FILTER (length(country) > 100))
    ]) AS rule
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products' AS table_name, unnest([
        ('primary_key', 'product_id', count() - count(DISTINCT product_id)),
        ('unique', 'sku', count(sku) - count(DISTINCT sku)),
        ('not_null', 'product_name', count() - count(product_name)),
        ('not_null', 'price', count() - count(price)),
        ('max_length', 'product_name', count() FILTER (length(product_name) > 255)),
        ('max_length', 'category', count() FILTER (length(category) > 100)),
        ('max_length', 'sku', count() FILTER (length(sku) > 50))
    ]) AS rule
    FROM shop_products
    UNION ALL
    SELECT 'shop_orders' AS table_name, unnest([
        ('primary_key', 'order_id', count() - count(DISTINCT order_id)),
        ('not_null', 'customer_id', count() - count(customer_id)),
        ('max_length', 'status', count() FILTER (length(status) > 50)),
        ('max_length', 'payment_method', count() FILTER (length(payment_method) > 50)),
        ('max_length', 'shipping_method', count() FILTER (length(shipping_method) > 50))
    ]) AS rule
    FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items' AS table_name, unnest([
        ('primary_key', 'order_item_id', count() - count(DISTINCT order_item_id)),
        ('not_null', 'order_id', count() - count(order_id)),
        ('not_null', 'product_id', count() - count(product_id)),
        ('not_null', 'quantity', count() - count(quantity)),
        ('not_null', 'unit_price', count() - count(unit_price))
    ]) AS rule
    FROM shop_order_items
)
SELECT table_name, rule[1] AS constraint_type, rule[2] AS column_name, rule[3] AS violations
FROM rules
