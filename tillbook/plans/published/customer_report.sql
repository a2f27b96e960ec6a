CREATE FUNCTION {database}.customer_report(
    days_back INT DEFAULT 90,
    as_of DATE DEFAULT DATE '{today}'
)
RETURNS TABLE
COMMENT 'Recent completed orders per customer name, highest spend first'
RETURN
SELECT customer_name,
       sum(orders) AS total_orders,
       CAST(sum(spent) AS DECIMAL(20, 2)) AS total_spent,
       try_divide(CAST(sum(spent) AS DOUBLE), sum(priced_orders)) AS avg_order,
       max(latest) AS last_order
FROM (
    SELECT customer_id,
           count(*) AS orders,
           count(total_amount) AS priced_orders,
           sum(total_amount) AS spent,
           max(order_date) AS latest
    FROM {database}.orders
    WHERE status = 'completed' AND order_date > CAST(date_sub(as_of, days_back) AS TIMESTAMP_NTZ)
    GROUP BY customer_id
)
JOIN {database}.customers USING (customer_id)
GROUP BY customer_name
ORDER BY total_spent DESC NULLS FIRST, customer_name
