-- Count and amount of the orders that exist after all changes.
SELECT image ->> '$.order_status' AS order_status,
       TRY_CAST(regexp_extract(image ->> '$.province_id', '^-?[0-9]+$') AS BIGINT) AS province_id,
       count(*) AS n_orders,
       CAST(coalesce(sum(TRY_CAST(image ->> '$.total_amount' AS DECIMAL(16, 2))), 0)
            AS DECIMAL(26, 2)) AS total_amount
FROM last_shop_records WHERE table_name = 'order_info' AND op <> 'd'
GROUP BY ALL
