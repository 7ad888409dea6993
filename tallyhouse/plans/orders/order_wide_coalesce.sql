-- Each line's newest wide row, with gaps filled from older ones.
WITH wide AS (
    SELECT (h.seq, l.seq) AS age, l.id AS detail_id, order_id, province_id, order_status,
           h.create_time, strftime(epoch_ms(h.create_ts), '%Y-%m-%d') AS create_date,
           coupon_reduce_amount, activity_reduce_amount, original_total_amount, feight_fee,
           total_amount, user_id, sku_id, sku_name, order_price, sku_num, split_activity_amount,
           split_coupon_amount, split_total_amount
    FROM headers h JOIN lines l ON l.order_id = h.id AND abs(l.create_ts - h.create_ts) <= 2000
)
SELECT detail_id, last(order_id ORDER BY age) AS order_id,
       last(province_id ORDER BY age) AS province_id,
       any_value(COLUMNS(* EXCLUDE (age, detail_id, order_id, province_id)) ORDER BY age DESC),
       count(*) AS n_versions
FROM wide GROUP BY detail_id
