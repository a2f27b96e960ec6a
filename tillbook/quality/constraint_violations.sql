-- DuckDB: how many staged sign-ups break each rule.
WITH rules AS (
    SELECT unnest([
        ('primary_key', 'intake_id', count() - count(DISTINCT intake_id)),
        ('unique', 'email', count(email) - count(DISTINCT email)),
        ('not_null', 'customer_name', count() - count(customer_name)),
        ('not_null', 'email', count() - count(email)),
        ('max_length', 'customer_name', count() FILTER (length(customer_name) > 255)),
        ('max_length', 'email', count() FILTER (length(email) > 255)),
        ('max_length', 'phone', count() FILTER (length(phone) > 50)),
        ('max_length', 'city', count() FILTER (length(city) > 100)),
        ('max_length', 'state', count() FILTER (length(state) > 50)),
        ('max_length', 'zip_code', count() FILTER (length(zip_code) > 20))
    ]) AS rule
    FROM customer_intake
)
SELECT rule[1] AS constraint_type, rule[2] AS column_name, rule[3] AS violations FROM rules
