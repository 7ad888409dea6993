-- The launch lines as typed columns.
SELECT seq, mid, claimed AS is_new,
       TRY_CAST(regexp_extract(doc ->> '$.common.user_id', '^-?[0-9]+$') AS BIGINT) AS user_id,
       doc ->> '$.common.channel' AS channel, doc ->> '$.common.app_version' AS app_version,
       doc ->> '$.start.entry' AS entry,
       TRY_CAST(regexp_extract(doc ->> '$.start.load_ms', '^-?[0-9]+$') AS BIGINT) AS load_ms,
       ts, dt
FROM good_lines WHERE is_launch
