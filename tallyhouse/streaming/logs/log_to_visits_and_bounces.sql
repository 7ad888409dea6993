-- The raw log's unique visits and bounces.
WITH pages AS (
    SELECT *, coalesce(doc ->> '$.page.last_page_id', '') = '' AS is_entry
    FROM good_lines WHERE NOT is_launch AND ts IS NOT NULL AND json_type(doc, '$.page') = 'OBJECT'
), judged AS (
    SELECT *, CASE WHEN coalesce(lead(ts) OVER device - ts >= 10000, true) THEN 'timeout'
                   WHEN lead(is_entry) OVER device THEN 'match' END AS kind
    FROM pages WINDOW device AS (PARTITION BY mid ORDER BY ts, seq)
)
SELECT kind, seq, mid, ts, page_id, is_new FROM judged WHERE is_entry AND kind IS NOT NULL
UNION ALL
SELECT 'visit', seq, mid, ts, page_id, is_new FROM pages WHERE is_entry
QUALIFY seq = min(seq) OVER (PARTITION BY mid, CAST(epoch_ms(ts) AS DATE))
