-- DuckDB: trailing 30-day figures for every day up to today.
WITH dated AS (
    SELECT *, order_date::DATE AS day FROM shop_orders WHERE day <= DATE '2025-06-15'
),
calendar AS (
    SELECT unnest(generate_series(min(day), DATE '2025-06-15', INTERVAL 1 DAY))::DATE AS activity_date
    FROM dated
)
SELECT activity_date, count() FILTER (day = activity_date) AS day_orders,
       count(order_id) AS orders_30d, coalesce(sum(total_amount), 0) AS revenue_30d,
       count(DISTINCT customer_id) AS customers_30d
FROM calendar LEFT JOIN dated ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL
