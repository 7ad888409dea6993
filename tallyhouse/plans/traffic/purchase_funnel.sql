-- Devices whose day, written as a string of stage numbers, holds the stages in order.
WITH stages(stage_no, page_id, pattern) AS (
    VALUES (1, 'product', '%1%'), (2, 'cart', '%1%2%'), (3, 'checkout', '%1%2%3%'),
           (4, 'payment', '%1%2%3%4%')
), device_days AS (
    SELECT dt, mid, string_agg(stage_no, '' ORDER BY ts, seq) AS trail
    FROM views LEFT JOIN stages USING (page_id) GROUP BY ALL
), counts AS (
    SELECT dt, stage_no, page_id, count(*) FILTER (trail LIKE pattern) AS n_devices
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_no FROM device_days) JOIN stages USING (stage_no)
    GROUP BY ALL
)
SELECT *, n_devices / nullif(lag(n_devices) OVER (PARTITION BY dt ORDER BY stage_no), 0)
              AS conversion
FROM counts
