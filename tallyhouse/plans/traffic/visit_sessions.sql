-- Each device's views, cut into visits at its entries.
SELECT first(seq ORDER BY ts, seq) AS first_seq, mid,
       first(user_id ORDER BY ts, seq) FILTER (user_id IS NOT NULL) AS user_id,
       first(channel ORDER BY ts, seq) AS channel, min(ts) AS start_ts, max(ts) AS end_ts,
       first(page_id ORDER BY ts, seq) AS landing_page, last(page_id ORDER BY ts, seq) AS exit_page,
       count(*) AS n_views, CAST(sum(greatest(dwell_ms, 0)) AS BIGINT) AS dwell_ms
FROM views GROUP BY mid, visit_no
