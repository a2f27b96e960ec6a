-- DuckDB: what a load does with the rows of each table.
WITH totals AS (
    SELECT order_id, total_amount AS old_total,
           round(coalesce(sum(quantity::DECIMAL(20, 0) * unit_price * (100 - discount) * 0.01), 0), 2) AS exact,
           coalesce(TRY_CAST(exact AS DECIMAL(10, 2)), old_total) AS new_total
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    GROUP BY order_id, old_total
),
fates AS (
    SELECT 'customers' AS table_name,
           length(customer_name) > 255 OR length(email) > 255 OR length(phone) > 50
               OR length(city) > 100 OR length(state) > 50 OR length(zip_code) > 20
               OR length(country) > 100
               OR customer_id > min(customer_id) OVER (PARTITION BY email) AS rejected,
           length(customer_name) >= 4 AND ends_with(customer_name, 'dup') AS purged,
           NULL::DECIMAL(10, 2) AS amount
    FROM shop_customers
    UNION ALL
    SELECT 'products',
           length(product_name) > 255 OR length(category) > 100 OR length(sku) > 50
               OR sku IS NOT NULL AND product_id > min(product_id) OVER (PARTITION BY sku),
           false, NULL
    FROM shop_products
    UNION ALL
    SELECT 'orders', greatest(length(status), length(payment_method), length(shipping_method)) > 50,
           notes = 'DELETED ROW FOR BLOAT', new_total
    FROM shop_orders JOIN totals USING (order_id)
    UNION ALL
    SELECT 'order_items', false, false, NULL FROM shop_order_items
),
screened AS (
    SELECT *, CASE WHEN rejected THEN 'rejected' WHEN purged THEN 'deleted' ELSE 'written' END AS fate
    FROM fates
)
SELECT table_name, count(fate) AS rows_read, count() FILTER (fate = 'rejected') AS rows_rejected,
       count() FILTER (fate = 'deleted') AS rows_deleted, count() FILTER (fate = 'written') AS rows_written,
       sum(amount) FILTER (fate = 'written') AS amount_total
FROM (SELECT unnest(['customers', 'products', 'orders', 'order_items']) AS table_name)
LEFT JOIN screened USING (table_name)
GROUP BY ALL
