-- Each device's views, cut at silences of over thirty minutes.
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS gap FROM views
), numbered AS (
    SELECT *, sum(if(gap > 1800000, 1, 0)) OVER (PARTITION BY mid ORDER BY ts, seq) AS session
    FROM gaps
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_views,
       count(*) FILTER (is_entry) AS n_entries
FROM numbered GROUP BY mid, session
