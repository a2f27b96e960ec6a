-- DuckDB: the verdict on each batch of sign-ups and the ids it gets.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN customer_name IS NULL OR email IS NULL THEN 'null_value'
                WHEN length(customer_name) > 255 OR length(email) > 255 OR length(city) > 100
                    OR length(phone) > 50 OR length(state) > 50 OR length(zip_code) > 20
                    THEN 'too_long' END AS problem
    FROM customer_intake
),
screened AS (
    SELECT batch_id,
           problem IS NOT NULL OR email IN (SELECT email FROM shop_customers)
               OR intake_id > min(intake_id) OVER (PARTITION BY email) AS bad
    FROM checked
),
batches AS (
    SELECT batch_id, count() AS row_count, count() FILTER (bad) AS bad_rows, bad_rows = 0 AS accepted
    FROM screened
    GROUP BY batch_id
),
numbered AS (
    SELECT batch_id, (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
               + (sum(row_count) OVER (ORDER BY batch_id))::BIGINT AS last_customer_id
    FROM batches WHERE accepted
)
SELECT batches.*, last_customer_id - row_count + 1 AS first_customer_id, last_customer_id
FROM batches LEFT JOIN numbered USING (batch_id)
