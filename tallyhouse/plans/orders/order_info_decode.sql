-- The feed's order headers whose numbers all fit and whose time is readable.
WITH typed AS (
    SELECT seq, new,
           TRY_CAST(regexp_extract(new ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
           TRY_CAST(regexp_extract(new ->> 'province_id', '^-?[0-9]+$') AS BIGINT) AS province_id,
           new ->> 'order_status' AS order_status,
           TRY_CAST(regexp_extract(new ->> 'user_id', '^-?[0-9]+$') AS BIGINT) AS user_id,
           TRY_CAST(new ->> 'total_amount' AS DECIMAL(16, 2)) AS total_amount,
           TRY_CAST(new ->> 'activity_reduce_amount' AS DECIMAL(16, 2)) AS activity_reduce_amount,
           TRY_CAST(new ->> 'coupon_reduce_amount' AS DECIMAL(16, 2)) AS coupon_reduce_amount,
           TRY_CAST(new ->> 'original_total_amount' AS DECIMAL(16, 2)) AS original_total_amount,
           TRY_CAST(new ->> 'feight_fee' AS DECIMAL(16, 2)) AS feight_fee,
           new ->> 'expire_time' AS expire_time,
           new ->> 'create_time' AS create_time,
           new ->> 'operate_time' AS operate_time
    FROM records
    WHERE database_name = 'shop' AND table_name = 'order_info' AND op IN ('c', 'r', 'u')
)
SELECT typed.* EXCLUDE (new), strftime(epoch_ms(create_ts), '%Y-%m-%d') AS create_date,
       strftime(epoch_ms(create_ts), '%H') AS create_hour, create_ts
FROM typed JOIN readable_times USING (create_time)
WHERE create_ts IS NOT NULL
  AND (id IS NULL) = ((new ->> 'id') IS NULL)
  AND (province_id IS NULL) = ((new ->> 'province_id') IS NULL)
  AND (user_id IS NULL) = ((new ->> 'user_id') IS NULL)
  AND (total_amount IS NULL) = ((new ->> 'total_amount') IS NULL)
  AND (activity_reduce_amount IS NULL) = ((new ->> 'activity_reduce_amount') IS NULL)
  AND (coupon_reduce_amount IS NULL) = ((new ->> 'coupon_reduce_amount') IS NULL)
  AND (original_total_amount IS NULL) = ((new ->> 'original_total_amount') IS NULL)
  AND (feight_fee IS NULL) = ((new ->> 'feight_fee') IS NULL)
