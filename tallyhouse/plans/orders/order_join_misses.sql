-- Header and line rows with no partner within two seconds.
WITH sides AS (
    SELECT 'header' AS side, seq, id AS order_id, create_ts FROM headers
    UNION ALL
    SELECT 'line', seq, order_id, create_ts FROM lines
), nearest AS (
    SELECT a.*, count(b.seq) AS n_partners, min(abs(a.create_ts - b.create_ts)) AS gap_ms
    FROM sides a LEFT JOIN sides b ON a.order_id = b.order_id AND a.side <> b.side
    GROUP BY ALL
)
SELECT side, seq, order_id,
       CASE WHEN create_ts IS NULL THEN 'bad_time' WHEN n_partners = 0 THEN 'no_partner'
            WHEN gap_ms IS NULL THEN 'partner_bad_time' ELSE 'out_of_range' END AS reason,
       gap_ms
FROM nearest WHERE gap_ms IS NULL OR gap_ms > 2000
