CREATE OR REPLACE VIEW {database}.customer_summary
COMMENT 'Every customer with lifetime figures over orders of any status'
AS
WITH figures AS (
    SELECT customer_id,
           count(*) AS orders,
           count(total_amount) AS priced_orders,
           sum(total_amount) AS total_spent,
           min(order_date) AS first_order,
           max(order_date) AS last_order
    FROM {database}.orders
    GROUP BY customer_id
)
SELECT customers.*,
       coalesce(orders, 0) AS order_count,
       total_spent, last_order, first_order,
       try_divide(CAST(total_spent AS DOUBLE), priced_orders) AS avg_order_value
FROM {database}.customers
LEFT JOIN figures USING (customer_id)
