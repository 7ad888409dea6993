-- Each device's earliest entry of every New York day.
WITH entries AS (
    SELECT *, CAST(timezone('America/New_York', timezone('UTC', epoch_ms(ts))) AS DATE)
                  AS visit_date
    FROM views WHERE is_entry
)
SELECT mid, visit_date, seq, ts, page_id, channel, user_id,
       count(*) OVER (PARTITION BY mid, visit_date) AS n_entries
FROM entries QUALIFY row_number() OVER (PARTITION BY mid, visit_date ORDER BY ts, seq) = 1
