-- DuckDB: customers with more than five orders above 500.
SELECT customer_name
FROM shop_customers JOIN shop_orders USING (customer_id)
GROUP BY customer_id, customer_name
HAVING count() FILTER (total_amount > 500) > 5
