-- The entries that bounced, and why.
SELECT p.*, v.outcome AS reason
FROM views v JOIN dwd_page_log p ON p.seq = v.seq
WHERE v.outcome <> 'stayed'
