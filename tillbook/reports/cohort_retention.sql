-- DuckDB: returning buyers per month of first completed order.
WITH sales AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date)::TIMESTAMP AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(total_amount) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
