-- DuckDB: the customers whose name is not a copy's.
SELECT * FROM shop_customers WHERE length(customer_name) < 4 OR NOT ends_with(customer_name, 'dup')
