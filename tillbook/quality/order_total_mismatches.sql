-- DuckDB: the orders whose total is not the value of their lines.
SELECT order_id, total_amount AS stored_total,
       round(coalesce(sum(quantity::DECIMAL(20, 0) * unit_price * (100 - discount) * 0.01), 0), 2) AS line_total,
       stored_total - line_total AS difference, count(order_item_id) AS line_count,
       line_count - count(discount) AS null_discount_lines
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY order_id, total_amount
HAVING stored_total IS DISTINCT FROM line_total
