-- DuckDB: customers ranked by lifetime spend.
WITH spend AS (
    SELECT customer_id, coalesce(sum(total_amount), 0) AS total_spent
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS spend_rank,
       1 + 10 * (row_number() OVER ranking - 1) // count() OVER () AS decile,
       sum(total_spent) OVER ranking AS running_spent
FROM spend
WINDOW ranking AS (ORDER BY total_spent DESC, customer_id)
