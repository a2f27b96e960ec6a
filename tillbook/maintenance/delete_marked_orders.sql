-- DuckDB: the orders without the purge marker.
SELECT * FROM shop_orders WHERE notes IS DISTINCT FROM 'DELETED ROW FOR BLOAT'
