-- DuckDB: every customer's lifetime value.
WITH figures AS (
    SELECT customer_id, count(order_id) AS orders, sum(total_amount) AS spent,
           avg(total_amount) AS mean, min(order_date) AS earliest, max(order_date) AS latest,
           year(latest) - year(earliest)
               - (strftime(latest, '%m%d%H%M%S%f') < strftime(earliest, '%m%d%H%M%S%f'))::INT AS years
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, coalesce(spent + 2 * mean * orders / greatest(years, 1), 0) AS lifetime_value
FROM figures
