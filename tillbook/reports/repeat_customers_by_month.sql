-- DuckDB: repeat-customer totals as of every month end.
WITH dated AS (
    SELECT * FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
    WHERE order_date IS NOT NULL
),
months AS (SELECT DISTINCT date_trunc('month', order_date)::TIMESTAMP AS month FROM dated),
regulars AS (
    SELECT month, customer_id, count() AS orders, sum(total_amount) AS spent
    FROM months JOIN dated ON order_date < month + INTERVAL 1 MONTH
    GROUP BY month, customer_id
    HAVING orders > 3 AND max(order_date) > month + INTERVAL 1 MONTH - INTERVAL 31 DAY
)
SELECT month, count(customer_id) AS repeat_customers,
       coalesce(sum(orders), 0)::BIGINT AS order_count, coalesce(sum(spent), 0) AS total_spent
FROM months LEFT JOIN regulars USING (month)
GROUP BY ALL
