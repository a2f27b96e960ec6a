CREATE FUNCTION {database}.repeat_customers(as_of DATE DEFAULT DATE '{today}')
RETURNS TABLE
COMMENT 'Lifetime totals by name of customers with over three orders, one in the last 30 days'
RETURN
SELECT customer_name,
       sum(order_count) AS order_count,
       CAST(sum(total_spent) AS DECIMAL(20, 2)) AS total_spent
FROM {database}.customer_summary
WHERE order_count > 3 AND last_order > CAST(date_sub(as_of, 30) AS TIMESTAMP_NTZ)
GROUP BY customer_name
