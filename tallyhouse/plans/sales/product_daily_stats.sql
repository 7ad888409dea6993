-- Views, orders and amounts per product and day.
WITH events AS (
    SELECT dt, sku_id, seq AS view_seq, mid FROM page_rows WHERE page_id = 'product'
    UNION ALL BY NAME
    SELECT CAST(epoch_ms(create_ts) AS DATE) AS dt, sku_id, order_id, sku_num, split_total_amount,
           order_id IN (SELECT order_id FROM newest_payments) AS paid
    FROM newest_lines
)
SELECT dt, sku_id, count(view_seq) AS n_views, count(DISTINCT mid) AS n_devices,
       count(DISTINCT order_id) AS n_orders, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS n_pieces,
       CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26, 2)) AS order_amount,
       CAST(coalesce(sum(split_total_amount) FILTER (paid), 0) AS DECIMAL(26, 2)) AS paid_amount
FROM events WHERE dt IS NOT NULL AND sku_id IS NOT NULL GROUP BY dt, sku_id
