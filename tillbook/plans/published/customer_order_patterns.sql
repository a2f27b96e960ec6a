CREATE OR REPLACE VIEW {database}.customer_order_patterns
COMMENT 'How regularly each customer orders, and how much their amounts vary'
AS
WITH figures AS (
    SELECT customer_id,
           count(*) AS orders,
           count(DISTINCT trunc(CAST(order_date AS DATE), 'month')) AS months,
           count(DISTINCT trunc(CAST(order_date AS DATE), 'week')) AS weeks,
           try_divide(CAST(sum(total_amount) AS DOUBLE), count(total_amount)) AS avg_order_value,
           stddev_samp(total_amount) AS order_value_stddev,
           min(order_date) AS first_order_date,
           max(order_date) AS last_order_date
    FROM {database}.orders
    GROUP BY customer_id
)
SELECT customer_id, customer_name,
       coalesce(months, 0) AS active_months,
       coalesce(weeks, 0) AS active_weeks,
       coalesce(orders, 0) AS total_orders,
       avg_order_value, order_value_stddev, last_order_date, first_order_date
FROM {database}.customers
LEFT JOIN figures USING (customer_id)
