-- DuckDB: customers grouped by chains of shared emails and phones.
WITH RECURSIVE keyed AS (
    SELECT customer_id,
           regexp_replace(
               translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '^dup_', ''
           ) AS email_key,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key
    FROM shop_customers
),
links AS (
    SELECT a.customer_id AS reached, b.customer_id AS next
    FROM keyed AS a JOIN keyed AS b USING (email_key) WHERE email_key <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM keyed AS a JOIN keyed AS b USING (phone_key) WHERE length(phone_key) >= 7
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM shop_customers
    UNION
    SELECT customer_id, next FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count() AS group_size FROM reach GROUP BY ALL
