-- DuckDB: each buyer's lifetime figures once all orders have arrived.
WITH figures AS (
    SELECT customer_id, count() AS order_count, sum(total_amount) AS total_spent,
           avg(total_amount) AS mean, min(order_date) AS earliest, max(order_date) AS latest,
           year(latest) - year(earliest)
               - (strftime(latest, '%m%d%H%M%S%f') < strftime(earliest, '%m%d%H%M%S%f'))::INT AS years
    FROM shop_orders
    GROUP BY customer_id
)
SELECT customer_id, order_count, total_spent, earliest AS first_order, latest AS last_order,
       coalesce(total_spent + 2 * mean * order_count / greatest(years, 1), 0) AS lifetime_value
FROM figures
