-- DuckDB: the orders with the filler as both addresses.
SELECT * REPLACE (
    repeat('Shipping address padding. ', 3) AS shipping_address,
    repeat('Billing address padding. ', 3) AS billing_address
)
FROM shop_orders
