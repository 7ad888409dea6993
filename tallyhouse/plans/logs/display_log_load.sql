-- The items that pages displayed, as typed columns.
SELECT seq, pos, mid, page_id, item ->> '$.kind' AS kind,
       TRY_CAST(regexp_extract(item ->> '$.sku_id', '^-?[0-9]+$') AS BIGINT) AS sku_id,
       item ->> '$.theme' AS theme, ts, dt
FROM good_lines JOIN shown_items USING (seq)
