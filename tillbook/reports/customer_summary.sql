-- DuckDB: every customer with lifetime order figures.
SELECT shop_customers.*, count(order_id) AS order_count, sum(total_amount) AS total_spent,
       max(order_date) AS last_order, min(order_date) AS first_order,
       avg(total_amount) AS avg_order_value
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
GROUP BY ALL
