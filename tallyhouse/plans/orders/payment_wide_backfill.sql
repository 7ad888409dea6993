-- The same rows as the wide payment stream, each with the date of its order.
SELECT w.*, CAST(epoch_ms(t.create_ts) AS DATE) AS order_date
FROM wide_payments w JOIN readable_times t ON t.create_time = w.order_create_time
