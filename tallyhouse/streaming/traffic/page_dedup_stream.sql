-- The first of each group of views that differ only in seq.
SELECT min(seq) AS seq, * EXCLUDE (seq)
FROM dwd_page_log WHERE mid IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
