-- DuckDB: each order's total as its lines imply it.
WITH totals AS (
    SELECT order_id, total_amount AS old_total,
           round(coalesce(sum(quantity::DECIMAL(20, 0) * unit_price * (100 - discount) * 0.01), 0), 2) AS exact,
           coalesce(TRY_CAST(exact AS DECIMAL(10, 2)), old_total) AS new_total
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    GROUP BY order_id, old_total
)
SELECT order_id, old_total, new_total AS total_amount, abs(exact) >= 100000000 AS overflow
FROM totals
