-- The feed's order lines whose numbers all fit and whose time is readable.
WITH typed AS (
    SELECT seq, new,
           TRY_CAST(regexp_extract(new ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
           TRY_CAST(regexp_extract(new ->> 'order_id', '^-?[0-9]+$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(new ->> 'sku_id', '^-?[0-9]+$') AS BIGINT) AS sku_id,
           TRY_CAST(new ->> 'order_price' AS DECIMAL(16, 2)) AS order_price,
           TRY_CAST(regexp_extract(new ->> 'sku_num', '^-?[0-9]+$') AS BIGINT) AS sku_num,
           new ->> 'sku_name' AS sku_name,
           new ->> 'create_time' AS create_time,
           TRY_CAST(new ->> 'split_total_amount' AS DECIMAL(16, 2)) AS split_total_amount,
           TRY_CAST(new ->> 'split_activity_amount' AS DECIMAL(16, 2)) AS split_activity_amount,
           TRY_CAST(new ->> 'split_coupon_amount' AS DECIMAL(16, 2)) AS split_coupon_amount
    FROM records
    WHERE database_name = 'shop' AND table_name = 'order_detail' AND op IN ('c', 'r', 'u')
)
SELECT typed.* EXCLUDE (new), create_ts
FROM typed JOIN readable_times USING (create_time)
WHERE create_ts IS NOT NULL
  AND (id IS NULL) = ((new ->> 'id') IS NULL)
  AND (order_id IS NULL) = ((new ->> 'order_id') IS NULL)
  AND (sku_id IS NULL) = ((new ->> 'sku_id') IS NULL)
  AND (sku_num IS NULL) = ((new ->> 'sku_num') IS NULL)
  AND (order_price IS NULL) = ((new ->> 'order_price') IS NULL)
  AND (split_total_amount IS NULL) = ((new ->> 'split_total_amount') IS NULL)
  AND (split_activity_amount IS NULL) = ((new ->> 'split_activity_amount') IS NULL)
  AND (split_coupon_amount IS NULL) = ((new ->> 'split_coupon_amount') IS NULL)
