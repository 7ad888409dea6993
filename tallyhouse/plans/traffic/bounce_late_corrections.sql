-- Entries whose outcome differs when late views are dropped.
WITH on_time AS (
    SELECT * FROM views QUALIFY max(ts) OVER (ORDER BY seq) - ts <= 2000
), live AS (
    SELECT seq, CASE WHEN coalesce(lead(ts) OVER device - ts >= 10000, true) THEN 'timeout'
                     WHEN lead(is_entry) OVER device THEN 'match' ELSE 'stayed' END AS outcome
    FROM on_time WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
)
SELECT seq, mid, ts, coalesce(live.outcome, 'dropped') AS live_outcome,
       views.outcome AS full_outcome
FROM views LEFT JOIN live USING (seq) WHERE live_outcome <> full_outcome
