-- DuckDB: rows, nulls, distinct values and range of every shop column.
WITH profiles AS (
    SELECT 'shop_customers' AS table_name, * FROM (UNPIVOT (
        SELECT [count()::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
        FROM shop_customers
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'shop_products' AS table_name, * FROM (UNPIVOT (
        SELECT [count()::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
        FROM shop_products
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'shop_orders' AS table_name, * FROM (UNPIVOT (
        SELECT [count()::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
        FROM shop_orders
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
    UNION ALL
    SELECT 'shop_order_items' AS table_name, * FROM (UNPIVOT (
        SELECT [count()::VARCHAR, count(COLUMNS(*))::VARCHAR, count(DISTINCT COLUMNS(*))::VARCHAR,
                min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR, typeof(min(COLUMNS(*)))]
        FROM shop_order_items
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures)
)
SELECT table_name, column_name, figures[1]::BIGINT AS row_count,
       row_count - figures[2]::BIGINT AS null_count, figures[3]::BIGINT AS distinct_count,
       if(figures[6] = 'TIMESTAMP', strftime(figures[4]::TIMESTAMP, '%c.%f'), figures[4]) AS min_value,
       if(figures[6] = 'TIMESTAMP', strftime(figures[5]::TIMESTAMP, '%c.%f'), figures[5]) AS max_value
FROM profiles
