-- The fates of the feed's records in a warehouse that has lost none of them.
WITH numeric_columns (sink_table, integers, amounts) AS (
    VALUES ('dwd_order_info', ['id', 'province_id', 'user_id'],
            ['total_amount', 'activity_reduce_amount', 'coupon_reduce_amount',
             'original_total_amount', 'feight_fee']),
           ('dwd_order_detail', ['id', 'order_id', 'sku_id', 'sku_num'],
            ['order_price', 'split_total_amount', 'split_activity_amount', 'split_coupon_amount']),
           ('dwd_payment_info', ['id', 'order_id', 'user_id'], ['total_amount'])
),
facts AS (
    SELECT seq, sink_table, create_ts,
           TRY_CAST(new ->> if(sink_table = 'dwd_order_info', 'id', 'order_id') AS BIGINT) AS order_id,
           create_ts IS NULL
           OR len([n FOR n IN integers IF (new ->> n) IS NOT NULL
                   AND TRY_CAST(regexp_extract(new ->> n, '^-?[0-9]+$') AS BIGINT) IS NULL]) > 0
           OR len([n FOR n IN amounts IF (new ->> n) IS NOT NULL
                   AND TRY_CAST(new ->> n AS DECIMAL(16, 2)) IS NULL]) > 0 AS is_dirty
    FROM routed JOIN numeric_columns USING (sink_table)
    LEFT JOIN readable_times ON create_time = (new ->> 'create_time')
    WHERE route = 'fact'
),
sound AS (SELECT * FROM facts WHERE NOT is_dirty),
joined AS (
    SELECT DISTINCT unnest([h.seq, l.seq, p.seq]) AS seq, true AS is_joined
    FROM sound h
    JOIN sound l ON l.sink_table = 'dwd_order_detail' AND l.order_id = h.order_id
                AND abs(l.create_ts - h.create_ts) <= 2000
    LEFT JOIN sound p ON p.sink_table = 'dwd_payment_info' AND p.order_id = h.order_id
                     AND p.create_ts - h.create_ts BETWEEN 0 AND 1800000
    WHERE h.sink_table = 'dwd_order_info'
)
SELECT CAST(captured_at AS DATE) AS dt, topic,
       CASE WHEN is_dirty THEN 'dirty'
            WHEN is_joined THEN 'joined'
            WHEN NOT is_dirty THEN 'unmatched'
            WHEN route IS NOT NULL THEN route
            WHEN database_name <> 'shop' THEN 'ignored'
            WHEN change_type IS NULL OR (before_image IS NULL) <> (old IS NULL)
              OR (after_image IS NULL) <> (new IS NULL) THEN 'quarantined'
            ELSE 'dropped' END AS fate,
       count(*) AS n_records, CAST(sum(n_rows - 1) AS BIGINT) AS n_repeats
FROM records
JOIN (SELECT seq, count(*) AS n_rows FROM cdc_feed GROUP BY seq) USING (seq)
LEFT JOIN (SELECT seq, route FROM routed) USING (seq)
LEFT JOIN facts USING (seq)
LEFT JOIN joined USING (seq)
GROUP BY ALL
