-- The page lines as typed columns.
SELECT seq, mid, claimed AS is_new,
       TRY_CAST(regexp_extract(doc ->> '$.common.user_id', '^-?[0-9]+$') AS BIGINT) AS user_id,
       doc ->> '$.common.channel' AS channel, doc ->> '$.common.app_version' AS app_version,
       TRY_CAST(regexp_extract(doc ->> '$.common.province_id', '^-?[0-9]+$') AS BIGINT)
           AS province_id,
       page_id, doc ->> '$.page.last_page_id' AS last_page_id,
       TRY_CAST(regexp_extract(doc ->> '$.page.sku_id', '^-?[0-9]+$') AS BIGINT) AS sku_id,
       doc ->> '$.page.keyword' AS keyword,
       TRY_CAST(regexp_extract(doc ->> '$.page.dwell_ms', '^-?[0-9]+$') AS BIGINT) AS dwell_ms,
       ts, CAST(coalesce(json_array_length(doc, '$.displays'), 0) AS INT) AS n_displays, dt
FROM good_lines WHERE NOT is_launch
