-- The rejected log lines, and why.
SELECT seq, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN regexp_full_match(coalesce(line, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'not_object' ELSE 'no_mid' END AS reason,
       line
FROM log_lines WHERE mid IS NULL
