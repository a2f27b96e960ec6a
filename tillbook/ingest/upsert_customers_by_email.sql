-- DuckDB: the customers after merging each email's latest sign-up.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN customer_name IS NULL OR email IS NULL THEN 'null_value'
                WHEN length(customer_name) > 255 OR length(email) > 255 OR length(city) > 100
                    OR length(phone) > 50 OR length(state) > 50 OR length(zip_code) > 20
                    THEN 'too_long' END AS problem
    FROM customer_intake
),
winners AS (
    SELECT DISTINCT ON (email) intake_id, customer_name, email, phone, address, city, state, zip_code
    FROM checked WHERE problem IS NULL
    ORDER BY email, submitted_at DESC NULLS LAST, intake_id DESC
)
SELECT *, 'kept' AS action FROM shop_customers ANTI JOIN winners USING (email)
UNION ALL
SELECT customer_id, winners.* EXCLUDE (intake_id), country, created_at, TIMESTAMP '2025-06-23', 'updated'
FROM winners JOIN shop_customers USING (email)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM shop_customers) + row_number() OVER (ORDER BY intake_id),
       winners.* EXCLUDE (intake_id), 'USA', TIMESTAMP '2025-06-23', TIMESTAMP '2025-06-23', 'inserted'
FROM winners ANTI JOIN shop_customers USING (email)
