-- DuckDB: the outcome of each sign-up and the row stored for it.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN customer_name IS NULL OR email IS NULL THEN 'null_value'
                WHEN length(customer_name) > 255 OR length(email) > 255 OR length(city) > 100
                    OR length(phone) > 50 OR length(state) > 50 OR length(zip_code) > 20
                    THEN 'too_long' END AS problem
    FROM customer_intake
),
screened AS (
    SELECT *, coalesce(problem, CASE
        WHEN email IN (SELECT email FROM shop_customers)
            OR intake_id > min(intake_id) OVER (PARTITION BY email, problem) THEN 'email_taken'
        ELSE 'inserted' END) AS outcome
    FROM checked
)
SELECT intake_id, outcome,
       (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
           + row_number() OVER (ORDER BY intake_id) AS customer_id,
       customer_name, email, phone, address, city, state, zip_code, 'USA' AS country,
       TIMESTAMP '2025-06-23' AS created_at, TIMESTAMP '2025-06-23' AS updated_at
FROM screened WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT intake_id, outcome FROM screened WHERE outcome <> 'inserted'
