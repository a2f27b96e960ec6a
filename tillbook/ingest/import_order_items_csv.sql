-- DuckDB: the outcome of each CSV line and the row stored for it.
WITH split AS (
    SELECT line_id, [nullif(trim(part, ' '), '') FOR part IN string_split(line_text, ',')] AS parts
    FROM item_csv_lines
),
typed AS (
    SELECT *,
           [regexp_extract(part, '^[+-]?[0-9]+$') FOR part IN parts] AS wholes,
           [regexp_extract(part, '^[+-]?[0-9]+(\.[0-9]+)?$') FOR part IN parts] AS decimals,
           TRY_CAST(wholes[1] AS BIGINT) AS order_id,
           TRY_CAST(wholes[2] AS BIGINT) AS product_id,
           TRY_CAST(wholes[3] AS INT) AS quantity,
           TRY_CAST(decimals[4] AS DECIMAL(10, 2)) AS unit_price,
           TRY_CAST(if(len(parts) = 4, '0', decimals[5]) AS DECIMAL(5, 2)) AS discount
    FROM split
),
screened AS (
    SELECT line_id, order_id, product_id, quantity, unit_price, discount,
           CASE WHEN coalesce(len(parts), 0) NOT IN (4, 5) THEN 'malformed'
                WHEN list_count([order_id, product_id, quantity, unit_price, discount][:len(parts)])
                    < list_count(parts) THEN 'bad_value'
                WHEN list_count(parts[:4]) < 4 THEN 'null_value'
                ELSE 'inserted' END AS outcome
    FROM typed
)
SELECT line_id, outcome,
       (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items)
           + row_number() OVER (ORDER BY line_id) AS order_item_id,
       order_id, product_id, quantity, unit_price, discount
FROM screened WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT line_id, outcome FROM screened WHERE outcome <> 'inserted'
