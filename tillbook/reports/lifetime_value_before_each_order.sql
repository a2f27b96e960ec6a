-- DuckDB: each order's customer value over strictly earlier orders.
WITH history AS (
    SELECT present.order_id, present.customer_id, count(past.order_id) AS previous_orders,
           sum(past.total_amount) AS spent, avg(past.total_amount) AS mean,
           min(past.order_date) AS earliest, max(past.order_date) AS latest,
           year(latest) - year(earliest)
               - (strftime(latest, '%m%d%H%M%S%f') < strftime(earliest, '%m%d%H%M%S%f'))::INT AS years
    FROM shop_orders AS present
    LEFT JOIN shop_orders AS past
        ON past.customer_id = present.customer_id AND past.order_date < present.order_date
    GROUP BY present.order_id, present.customer_id
)
SELECT order_id, customer_id, previous_orders,
       coalesce(spent + 2 * mean * previous_orders / greatest(years, 1), 0) AS lifetime_value
FROM history
