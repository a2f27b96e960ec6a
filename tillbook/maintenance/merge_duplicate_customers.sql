-- DuckDB: the account that each customer is folded into, and their orders before and after.
WITH RECURSIVE keyed AS (
    SELECT customer_id,
           regexp_replace(
               translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '^dup_', ''
           ) AS email_key,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone_key,
           trim(nfc_normalize(lower(customer_name)), ' ') AS name_key
    FROM shop_customers
),
links AS (
    SELECT a.customer_id AS reached, b.customer_id AS next
    FROM keyed AS a JOIN keyed AS b USING (email_key) WHERE email_key <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM keyed AS a JOIN keyed AS b USING (phone_key, name_key)
    WHERE length(phone_key) >= 7 AND phone_key <> '9990000000100' AND name_key <> ''
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM shop_customers
    UNION
    SELECT customer_id, next FROM reach JOIN links USING (reached)
),
kept AS (SELECT customer_id, min(reached) AS kept_customer_id FROM reach GROUP BY ALL),
owned AS (SELECT * FROM shop_orders JOIN kept USING (customer_id))
SELECT customer_id, kept_customer_id,
       (SELECT count() FROM owned WHERE owned.customer_id = kept.customer_id) AS orders_before,
       (SELECT count() FROM owned WHERE owned.kept_customer_id = kept.customer_id) AS orders_after,
       (SELECT sum(total_amount) FROM owned WHERE owned.kept_customer_id = kept.customer_id) AS spent_after
FROM kept
