-- DuckDB: the other system's orders in the shop's schema.
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate AS order_date,
       CASE o_orderstatus WHEN 'F' THEN 'completed' WHEN 'P' THEN 'shipped' WHEN 'O' THEN 'pending'
           END AS status,
       TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
       NULL::VARCHAR AS shipping_address, NULL::VARCHAR AS billing_address,
       NULL::VARCHAR AS payment_method, NULL::VARCHAR AS shipping_method,
       nullif(o_orderpriority, '4-NOT SPECIFIED') AS notes,
       TIMESTAMP '2025-06-23' AS created_at, TIMESTAMP '2025-06-23' AS updated_at
FROM orders
WHERE o_custkey IS NOT NULL AND (o_totalprice IS NULL OR total_amount IS NOT NULL)
