-- A timestamp's text from its sixth character on is its place within the year.
CREATE FUNCTION {database}.customer_lifetime_value(wanted_id BIGINT)
RETURNS DOUBLE
COMMENT 'Spend so far plus two more years at the mean amount and yearly frequency'
RETURN coalesce(
    (
        SELECT spent + 2 * try_divide(spent, priced_orders) * orders / greatest(years, 1)
        FROM (
            SELECT count(*) AS orders,
                   count(total_amount) AS priced_orders,
                   CAST(sum(total_amount) AS DOUBLE) AS spent,
                   year(max(order_date)) - year(min(order_date)) - CAST(
                       substr(string(max(order_date)), 6)
                           < substr(string(min(order_date)), 6) AS INT
                   ) AS years
            FROM {database}.orders
            WHERE customer_id = wanted_id
        )
    ),
    0
)
