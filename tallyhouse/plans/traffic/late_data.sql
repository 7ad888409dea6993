-- Views that trail the newest earlier one by over two seconds.
SELECT seq, mid, ts, max(ts) OVER (ORDER BY seq) - ts AS behind_ms,
       behind_ms > 100000 AS beyond_visit_delay
FROM dwd_page_log WHERE ts IS NOT NULL QUALIFY behind_ms > 2000
