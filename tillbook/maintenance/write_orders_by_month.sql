-- DuckDB: control figures for each month of orders.
SELECT date_trunc('month', order_date)::TIMESTAMP AS month, count() AS row_count,
       min(order_id) AS min_order_id, max(order_id) AS max_order_id,
       sum(total_amount) AS amount_total, count(notes) AS rows_with_notes,
       coalesce(sum(length(notes)), 0)::BIGINT AS notes_length
FROM shop_orders
GROUP BY ALL
