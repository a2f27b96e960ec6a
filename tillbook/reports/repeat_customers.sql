-- DuckDB: lifetime totals by name of active customers with over three orders.
WITH regulars AS (
    SELECT * FROM shop_orders
    WINDOW own AS (PARTITION BY customer_id)
    QUALIFY count() OVER own > 3 AND bool_or(order_date > TIMESTAMP '2025-05-16') OVER own
)
SELECT customer_name, count() AS order_count, sum(total_amount) AS total_spent
FROM regulars JOIN shop_customers USING (customer_id)
GROUP BY ALL
