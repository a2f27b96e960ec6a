-- DuckDB: the customers and every renamed copy that fits.
WITH copies AS (
    SELECT * REPLACE (
        concat(customer_name, '_dup') AS customer_name, concat('dup_', email) AS email, 'USA' AS country,
        TIMESTAMP '2025-06-23' AS created_at, TIMESTAMP '2025-06-23' AS updated_at
    )
    FROM shop_customers
)
SELECT * FROM shop_customers
UNION ALL
SELECT * REPLACE (
    (SELECT max(customer_id) FROM shop_customers) + row_number() OVER (ORDER BY customer_id) AS customer_id
)
FROM copies ANTI JOIN shop_customers USING (email)
WHERE length(customer_name) <= 255 AND length(email) <= 255
