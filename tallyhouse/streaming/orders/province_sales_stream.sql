-- Sales per hour and province, from the first row of each header and line id.
WITH first_headers AS (SELECT * FROM headers QUALIFY seq = min(seq) OVER (PARTITION BY id)),
first_lines AS (SELECT * FROM lines QUALIFY seq = min(seq) OVER (PARTITION BY id))
SELECT time_bucket(INTERVAL 1 HOUR, epoch_ms(h.create_ts)) AS window_start, h.province_id,
       p.name AS province_name, count(DISTINCT h.id) AS n_orders, count(*) AS n_lines,
       CAST(coalesce(sum(l.split_total_amount), 0) AS DECIMAL(26, 2)) AS revenue
FROM first_headers h
JOIN first_lines l ON l.order_id = h.id AND abs(l.create_ts - h.create_ts) <= 2000
LEFT JOIN dim_base_province p ON p.id = CAST(h.province_id AS VARCHAR)
GROUP BY ALL
