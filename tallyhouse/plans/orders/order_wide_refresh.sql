-- The wide rows with each brand's newest name.
WITH renames AS (
    SELECT row_id, arg_max_null(image ->> '$.tm_name', seq) AS new_name FROM shop_records
    WHERE table_name = 'base_trademark' AND op IN ('c', 'u') AND json_exists(image, '$.tm_name')
    GROUP BY row_id
)
SELECT detail_id, order_id, create_date, tm_id,
       CASE WHEN row_id IS NULL THEN w.tm_name ELSE new_name END AS tm_name,
       row_id IS NOT NULL AND new_name IS DISTINCT FROM w.tm_name AS refreshed
FROM wide_orders w LEFT JOIN renames ON row_id = CAST(tm_id AS VARCHAR)
