-- The same rows as the bounce stream, each with its UTC day.
SELECT p.*, v.outcome AS reason, v.dt
FROM views v JOIN dwd_page_log p ON p.seq = v.seq
WHERE v.outcome <> 'stayed'
