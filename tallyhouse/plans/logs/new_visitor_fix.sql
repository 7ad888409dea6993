-- Only a device's earliest claim to be new stands.
SELECT seq, mid, ts, claimed,
       CASE WHEN claimed = '1'
             AND row_number() OVER (PARTITION BY mid, claimed ORDER BY ts NULLS LAST, seq) > 1
            THEN '0' ELSE claimed END AS is_new
FROM good_lines
