-- DuckDB: the step log of the seven bulk updates.
WITH totals AS (
    SELECT order_id, total_amount AS old_total,
           round(coalesce(sum(quantity::DECIMAL(20, 0) * unit_price * (100 - discount) * 0.01), 0), 2) AS exact,
           coalesce(TRY_CAST(exact AS DECIMAL(10, 2)), old_total) AS new_total
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    GROUP BY order_id, old_total
),
order_counts AS (
    SELECT count() AS orders,
           count() FILTER (new_total IS DISTINCT FROM old_total) AS retotalled,
           count() FILTER (stays) AS orders_left,
           count() FILTER (stays AND (
               shipping_address IS DISTINCT FROM repeat('Shipping address padding. ', 3)
               OR billing_address IS DISTINCT FROM repeat('Billing address padding. ', 3)
           )) AS readdressed
    FROM (SELECT *, notes IS DISTINCT FROM 'DELETED ROW FOR BLOAT' AS stays FROM shop_orders)
    JOIN totals USING (order_id)
),
customer_counts AS (
    SELECT count() AS customers,
           count() FILTER (fits) AS copied,
           count() FILTER (stays) AS customers_left,
           count(address) FILTER (stays) AS extended
    FROM (
        SELECT address, length(customer_name) < 4 OR NOT ends_with(customer_name, 'dup') AS stays,
               greatest(length(customer_name), length(email)) <= 251
                   AND concat('dup_', email) NOT IN (SELECT email FROM shop_customers) AS fits
        FROM shop_customers
    )
),
log AS (
    SELECT unnest([
        (1, 'recompute_order_totals', 'orders', retotalled, orders),
        (2, 'clone_orders', 'orders', orders, 2 * orders),
        (3, 'delete_marked_orders', 'orders', 2 * orders - orders_left, orders_left),
        (4, 'clone_customers', 'customers', copied, customers + copied),
        (5, 'delete_customers_like', 'customers', customers + copied - customers_left, customers_left),
        (6, 'append_customer_address', 'customers', extended, customers_left),
        (7, 'set_order_addresses', 'orders', readdressed, orders_left)
    ]) AS line
    FROM order_counts POSITIONAL JOIN customer_counts
)
SELECT line[1] AS step_number, line[2] AS step_name, line[3] AS table_name,
       line[4] AS rows_changed, line[5] AS rows_after
FROM log
