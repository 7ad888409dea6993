-- The five most viewed products of every hour that starts on a quarter hour.
WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, epoch_ms(ts)) - INTERVAL (15 * back) MINUTE
               AS window_start,
           sku_id, count(*) AS n_views
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM dwd_page_log)
    WHERE page_id = 'product' AND sku_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_views DESC, sku_id) AS INT)
           AS place,
       sku_id, n_views
FROM counts QUALIFY place <= 5
