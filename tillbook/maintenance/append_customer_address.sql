-- DuckDB: the customers with the filler added to each address.
SELECT * REPLACE (address || ' - ' || repeat('Extra data for size. ', 3) AS address)
FROM shop_customers
