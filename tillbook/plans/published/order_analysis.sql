-- Earlier orders are counted per customer and hour, and then within the hour, and the name is
-- looked up once per hour. Orders with one date, or none, are spread over salts. So no window or
-- join has all the orders of a busy customer on one key.
CREATE OR REPLACE VIEW {database}.order_analysis
COMMENT 'Each completed order with its lines, units, customer name and number of earlier orders'
AS
WITH salted AS (
    SELECT *, pmod(xxhash64(order_id), 65536) AS salt FROM {database}.orders
),
moments AS (
    SELECT customer_id AS buyer_id, order_date AS moment, salt AS moment_salt,
           unix_date(CAST(order_date AS DATE)) * 24L + hour(order_date) AS order_hour,
           count(order_date) AS orders
    FROM salted
    GROUP BY customer_id, order_date, salt
),
hours AS (
    SELECT buyer_id, order_hour,
           sum(sum(orders)) OVER (PARTITION BY buyer_id ORDER BY order_hour) - sum(orders) AS earlier
    FROM moments
    GROUP BY buyer_id, order_hour
),
named_hours AS (
    SELECT hours.*, customer_name FROM hours LEFT JOIN {database}.customers ON customer_id = buyer_id
),
histories AS (
    SELECT m.buyer_id, moment, moment_salt, customer_name,
           earlier + sum(orders) OVER up_to_moment - sum(orders) OVER at_moment AS previous_orders
    FROM moments AS m
    JOIN named_hours AS h ON m.buyer_id = h.buyer_id AND m.order_hour <=> h.order_hour
    WINDOW up_to_moment AS (PARTITION BY m.buyer_id, m.order_hour ORDER BY moment),
           at_moment AS (PARTITION BY m.buyer_id, m.order_hour ORDER BY moment RANGE CURRENT ROW)
),
lines AS (
    SELECT order_id, count(*) AS item_count, sum(quantity) AS total_items
    FROM {database}.order_items
    GROUP BY order_id
)
SELECT order_id, customer_id, total_amount,
       coalesce(item_count, 0) AS item_count,
       total_items,
       customer_name,
       previous_orders
FROM salted
JOIN histories ON buyer_id = customer_id AND moment <=> order_date AND moment_salt = salt
LEFT JOIN lines USING (order_id)
WHERE status = 'completed'
