-- Devices with thirty or more views in a minute.
WITH bursts AS (
    SELECT *, count(*) OVER (PARTITION BY mid ORDER BY ts RANGE 59999 PRECEDING) AS burst FROM views
)
SELECT mid, max(burst) AS peak_views, first(ts ORDER BY burst DESC, ts) AS peak_ts,
       count(*) AS n_views, count(DISTINCT user_id) AS n_users
FROM bursts GROUP BY mid HAVING peak_views >= 30
