-- Each line with the last record of its product at or before the line's time.
WITH matched AS (
    SELECT l.id, l.sku_id, l.order_price, CASE WHEN r.op <> 'd' THEN r.seq END AS sku_seq,
           CASE WHEN r.op <> 'd' THEN r.image END AS image
    FROM newest_lines l LEFT JOIN (SELECT * FROM shop_records WHERE table_name = 'sku_info') r
      ON r.row_id = CAST(l.sku_id AS VARCHAR) AND r.captured_at <= epoch_ms(l.create_ts)
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY r.captured_at DESC, r.seq DESC) = 1
)
SELECT id AS detail_id, sku_id, order_price, sku_seq IS NOT NULL AS sku_found, sku_seq,
       image ->> '$.sku_name' AS sku_name,
       TRY_CAST(regexp_extract(image ->> '$.category3_id', '^-?[0-9]+$') AS BIGINT) AS category3_id,
       TRY_CAST(image ->> '$.price' AS DECIMAL(16, 2)) AS list_price
FROM matched
