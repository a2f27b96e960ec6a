-- DuckDB: orders above their customer's mean amount.
SELECT * FROM shop_orders
WINDOW own AS (PARTITION BY customer_id)
QUALIFY total_amount * count(total_amount) OVER own > sum(total_amount) OVER own
