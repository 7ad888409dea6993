-- Common table expressions that the statement of any result may use.

-- Log lines, with `doc` set where the line is one JSON object.
log_lines AS (
    SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS dt,
           doc ->> '$.common.mid' AS mid,
           doc ->> '$.common.is_new' AS claimed,
           doc ->> '$.page.page_id' AS page_id,
           TRY_CAST(regexp_extract(doc ->> '$.ts', '^-?[0-9]+$') AS BIGINT) AS ts,
           coalesce(doc ->> '$.start', '') <> '' AS is_launch
    FROM (SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS doc
          FROM ods_base_log)
),
good_lines AS (
    SELECT *,
           CASE WHEN claimed = '1'
                 AND seq > min(seq) FILTER (claimed = '1') OVER (PARTITION BY mid) THEN '0'
                ELSE claimed END AS is_new
    FROM log_lines WHERE mid IS NOT NULL
),
shown_items AS (
    SELECT seq, CAST(pos AS INTEGER) AS pos, doc -> ('$.displays[' || pos || ']') AS item
    FROM (SELECT seq, doc,
                 unnest(range(CAST(json_array_length(doc, '$.displays') AS BIGINT))) AS pos
          FROM good_lines WHERE NOT is_launch)
),
impressions AS (
    SELECT seq, pos, ts, item ->> '$.kind' AS kind,
           coalesce((item ->> '$.sku_id') = next_sku AND next_ts - ts <= 1800000, false) AS clicked
    FROM (SELECT seq, ts, lead(ts) OVER device AS next_ts,
                 lead(doc ->> '$.page.sku_id') OVER device AS next_sku
          FROM good_lines WHERE NOT is_launch AND ts IS NOT NULL
          WINDOW device AS (PARTITION BY mid ORDER BY ts, seq))
    JOIN shown_items USING (seq)
    WHERE (item ->> '$.sku_id') IS NOT NULL
),

-- Page views.
page_rows AS (
    SELECT *, CAST(epoch_ms(ts) AS DATE) AS dt, coalesce(last_page_id, '') = '' AS is_entry
    FROM dwd_page_log
),
views AS (
    SELECT *,
           CASE WHEN NOT is_entry THEN NULL
                WHEN coalesce(lead(ts) OVER device - ts >= 10000, true) THEN 'timeout'
                WHEN lead(is_entry) OVER device THEN 'match'
                ELSE 'stayed' END AS outcome,
           is_entry AND seq = min(seq) FILTER (is_entry) OVER (PARTITION BY mid, dt) AS is_visit,
           sum(CAST(is_entry AS INT)) OVER device AS visit_no
    FROM page_rows WHERE mid IS NOT NULL AND ts IS NOT NULL
    WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
),
active_days AS (SELECT DISTINCT mid, dt FROM views WHERE is_entry),

-- Change records. In `old` and `new` numbers are quoted, so that reading them keeps every digit.
records AS (
    SELECT *, CASE WHEN op = 'd' THEN old WHEN op IN ('c', 'r', 'u') THEN new END AS image
    FROM (
        SELECT seq, captured_at AT TIME ZONE 'UTC' AS captured_at, topic, op,
               before_image, after_image,
               regexp_extract(topic, '^[^.]*\.([^.]*)\.([^.]*)$', 1) AS database_name,
               regexp_extract(topic, '^[^.]*\.([^.]*)\.([^.]*)$', 2) AS table_name,
               CASE op WHEN 'c' THEN 'insert' WHEN 'r' THEN 'insert'
                       WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' END AS change_type,
               CASE WHEN try(json_type(before_image)) = 'OBJECT' THEN regexp_replace(
                   before_image, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g'
               ) END AS old,
               CASE WHEN try(json_type(after_image)) = 'OBJECT' THEN regexp_replace(
                   after_image, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g'
               ) END AS new
        FROM (SELECT DISTINCT * FROM cdc_feed)
    )
),
keyed_records AS (
    SELECT *, image ->> '$.id' AS row_id FROM records WHERE (image ->> '$.id') IS NOT NULL
),
shop_records AS (SELECT * FROM keyed_records WHERE database_name = 'shop'),
last_shop_records AS (
    SELECT * FROM shop_records
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY seq DESC) = 1
),
rule_records AS (
    SELECT image ->> '$.source_table' AS source_table, image ->> '$.operate_type' AS operate_type,
           image ->> '$.sink_type' AS sink_type, image ->> '$.sink_table' AS sink_table,
           image ->> '$.sink_columns' AS sink_columns, image ->> '$.primary_key' AS primary_key,
           image ->> '$.sink_extend' AS sink_extend, seq, op
    FROM records
    WHERE database_name = 'shop_config' AND table_name = 'table_process'
      AND source_table IS NOT NULL AND operate_type IS NOT NULL
),
final_rules AS (
    SELECT * EXCLUDE (op) FROM rule_records
    QUALIFY row_number() OVER (PARTITION BY source_table, operate_type ORDER BY seq DESC) = 1
        AND op <> 'd'
),
routed AS (
    SELECT c.seq, c.table_name, c.change_type, c.after_image, c.new,
           r.sink_table, string_split(r.sink_columns, ',') AS sink_columns, r.primary_key,
           CASE WHEN r.op <> 'd' AND r.sink_type = 'kafka' THEN 'fact'
                WHEN r.op <> 'd' AND r.sink_type = 'hbase' THEN 'dimension'
                ELSE 'unrouted' END AS route
    FROM (SELECT * FROM records
          WHERE database_name = 'shop' AND op IN ('c', 'r', 'u') AND new IS NOT NULL) c
    ASOF LEFT JOIN rule_records r
      ON r.source_table = c.table_name AND r.operate_type = c.change_type AND c.seq >= r.seq
),

-- The upserts of valid rules, and the newest value of each cell that they write.
upserts AS (
    SELECT seq, new, sink_columns, lower(sink_table) AS sink_table,
           new ->> coalesce(primary_key, 'id') AS row_key
    FROM (SELECT *, [trim(name) FOR name IN coalesce(sink_columns, []) IF trim(name) <> ''] AS names
          FROM routed)
    WHERE route = 'dimension' AND row_key IS NOT NULL AND regexp_full_match(sink_table, '\w+')
      AND len([name FOR name IN names IF NOT regexp_full_match(name, '\w+')]) = 0
      AND list_unique(names) = list_unique([lower(name) FOR name IN names])
),
cells AS (
    SELECT sink_table, row_key, lower(name) AS column_name,
           arg_max_null(new ->> name, seq) AS cell_value
    FROM (SELECT *, unnest(json_keys(new)) AS name FROM upserts)
    WHERE list_contains(sink_columns, name)
    GROUP BY ALL
),

-- Every readable time text in the tables, in epoch milliseconds.
readable_times AS (
    SELECT create_time,
           CASE WHEN regexp_full_match(create_time, '[0-9]{13}')
                THEN TRY_CAST(create_time AS BIGINT)
                WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = create_time AND year(parsed) > 0
                THEN epoch_ms(parsed) END AS create_ts
    FROM (
        SELECT create_time, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS parsed
        FROM (SELECT create_time FROM dwd_order_info
              UNION SELECT create_time FROM dwd_order_detail
              UNION SELECT create_time FROM dwd_payment_info
              UNION SELECT birthday FROM dim_user_info
              UNION SELECT birthday || ' 00:00:00' FROM dim_user_info
              UNION SELECT new ->> '$.create_time' FROM records)
    )
),

-- Orders.
headers AS (SELECT * FROM dwd_order_info LEFT JOIN readable_times USING (create_time)),
lines AS (SELECT * FROM dwd_order_detail LEFT JOIN readable_times USING (create_time)),
payments AS (SELECT * FROM dwd_payment_info LEFT JOIN readable_times USING (create_time)),
newest_headers AS (SELECT * FROM headers QUALIFY seq = max(seq) OVER (PARTITION BY id)),
newest_lines AS (SELECT * FROM lines QUALIFY seq = max(seq) OVER (PARTITION BY id)),
newest_payments AS (SELECT * FROM payments QUALIFY seq = max(seq) OVER (PARTITION BY id)),
placed_orders AS (
    SELECT *, EXISTS (SELECT 1 FROM payments p
                      WHERE p.order_id = h.id
                        AND p.create_ts - h.create_ts BETWEEN 0 AND 1800000) AS paid
    FROM (SELECT * FROM headers WHERE create_ts IS NOT NULL
          QUALIFY seq = min(seq) OVER (PARTITION BY id)) h
),
buyers AS (
    SELECT user_id,
           CAST(DATE '2024-03-15' - CAST(epoch_ms(max(create_ts)) AS DATE) AS INT) AS recency_days,
           count(*) AS n_orders,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS spend
    FROM newest_headers
    WHERE user_id IS NOT NULL AND create_ts < epoch_ms(TIMESTAMP '2024-03-15')
    GROUP BY user_id
),
skus AS (
    SELECT id, sku_name,
           TRY_CAST(regexp_extract(spu_id, '^-?[0-9]+$') AS BIGINT) AS spu_id,
           TRY_CAST(regexp_extract(tm_id, '^-?[0-9]+$') AS BIGINT) AS tm_id,
           TRY_CAST(regexp_extract(category3_id, '^-?[0-9]+$') AS BIGINT) AS category3_id
    FROM dim_sku_info
),
users AS (
    SELECT id, gender,
           CAST((epoch_ms(TIMESTAMP '2024-03-15') - create_ts) // 31536000000 AS INT) AS age
    FROM dim_user_info LEFT JOIN readable_times
      ON create_time = if(length(birthday) = 10, birthday || ' 00:00:00', birthday)
),
wide_orders AS (
    SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num,
           CASE WHEN k.id IS NULL THEN l.sku_name ELSE k.sku_name END AS sku_name,
           h.province_id, h.order_status, h.user_id, h.total_amount, h.activity_reduce_amount,
           h.coupon_reduce_amount, h.original_total_amount, h.feight_fee,
           CAST(NULL AS DECIMAL(16, 2)) AS split_feight_fee,
           l.split_activity_amount, l.split_coupon_amount, l.split_total_amount,
           CAST(NULL AS VARCHAR) AS expire_time, h.create_time,
           CAST(NULL AS VARCHAR) AS operate_time,
           strftime(epoch_ms(h.create_ts), '%Y-%m-%d') AS create_date,
           strftime(epoch_ms(h.create_ts), '%H') AS create_hour,
           p.name AS province_name, p.area_code AS province_area_code,
           p.iso_code AS province_iso_code, p.iso_3166_2 AS province_3166_2_code,
           u.age AS user_age, u.gender AS user_gender, k.spu_id, k.tm_id, k.category3_id,
           f.spu_name, b.tm_name, c.name AS category3_name
    FROM headers h
    JOIN lines l ON l.order_id = h.id AND abs(l.create_ts - h.create_ts) <= 2000
    LEFT JOIN users u ON u.id = CAST(h.user_id AS VARCHAR)
    LEFT JOIN dim_base_province p ON p.id = CAST(h.province_id AS VARCHAR)
    LEFT JOIN skus k ON k.id = CAST(l.sku_id AS VARCHAR)
    LEFT JOIN dim_spu_info f ON f.id = CAST(k.spu_id AS VARCHAR)
    LEFT JOIN dim_base_trademark b ON b.id = CAST(k.tm_id AS VARCHAR)
    LEFT JOIN dim_base_category3 c ON c.id = CAST(k.category3_id AS VARCHAR)
),
wide_payments AS (
    SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time,
           p.callback_time,
           w.* EXCLUDE (expire_time, operate_time, create_date, create_hour)
               REPLACE (p.user_id AS user_id, p.total_amount AS total_amount)
               RENAME (create_time AS order_create_time)
    FROM wide_orders w
    JOIN readable_times t ON t.create_time = w.create_time
    JOIN payments p ON p.order_id = w.order_id AND p.create_ts - t.create_ts BETWEEN 0 AND 1800000
)
