-- The feed's payments whose numbers all fit and whose time is readable.
WITH typed AS (
    SELECT seq, new,
           TRY_CAST(regexp_extract(new ->> 'id', '^-?[0-9]+$') AS BIGINT) AS id,
           TRY_CAST(regexp_extract(new ->> 'order_id', '^-?[0-9]+$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(new ->> 'user_id', '^-?[0-9]+$') AS BIGINT) AS user_id,
           TRY_CAST(new ->> 'total_amount' AS DECIMAL(16, 2)) AS total_amount,
           new ->> 'subject' AS subject, new ->> 'payment_type' AS payment_type,
           new ->> 'create_time' AS create_time, new ->> 'callback_time' AS callback_time
    FROM records
    WHERE database_name = 'shop' AND table_name = 'payment_info' AND op IN ('c', 'r', 'u')
)
SELECT typed.* EXCLUDE (new), create_ts
FROM typed JOIN readable_times USING (create_time)
WHERE create_ts IS NOT NULL
  AND (id IS NULL) = ((new ->> 'id') IS NULL)
  AND (order_id IS NULL) = ((new ->> 'order_id') IS NULL)
  AND (user_id IS NULL) = ((new ->> 'user_id') IS NULL)
  AND (total_amount IS NULL) = ((new ->> 'total_amount') IS NULL)
