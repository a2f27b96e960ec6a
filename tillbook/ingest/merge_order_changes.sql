-- DuckDB: the orders after each one's latest change.
WITH deciding AS (
    SELECT DISTINCT ON (order_id) *
    FROM order_changes
    WHERE operation = 'DELETE' OR customer_id IS NOT NULL
    ORDER BY order_id, changed_at DESC, change_id DESC
)
SELECT *, 'kept' AS action FROM shop_orders ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT order_id, deciding.customer_id, deciding.order_date, deciding.status, deciding.total_amount,
       shipping_address, billing_address, payment_method, shipping_method, notes,
       if(known.order_id IS NULL, changed_at, created_at), changed_at,
       if(known.order_id IS NULL, 'inserted', 'updated')
FROM deciding LEFT JOIN shop_orders AS known USING (order_id)
WHERE operation <> 'DELETE'
