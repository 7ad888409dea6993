-- Every record of the four log topics. The spelling of the JSON in `payload` is free.
WITH corrected AS (
    SELECT * REPLACE (
        CASE WHEN is_new <> claimed
             THEN CAST(json_merge_patch(doc, '{"common": {"is_new": "0"}}') AS VARCHAR)
             ELSE doc END AS doc)
    FROM good_lines
)
SELECT 'dirty_log' AS topic, seq, -1 AS pos, NULL AS mid, NULL AS is_new, NULL AS page_id,
       NULL AS ts, line AS payload
FROM log_lines WHERE mid IS NULL
UNION ALL
SELECT 'dwd_start_log', seq, -1, mid, is_new, page_id, ts, doc FROM corrected WHERE is_launch
UNION ALL
SELECT 'dwd_page_log', seq, -1, mid, is_new, page_id, ts,
       CAST(json_merge_patch(doc, '{"displays": null}') AS VARCHAR)
FROM corrected WHERE NOT is_launch
UNION ALL
SELECT 'dwd_display_log', seq, pos, mid, is_new, page_id, ts,
       CASE WHEN json_type(item) <> 'OBJECT' THEN CAST(item AS VARCHAR)
            ELSE replace(json_merge_patch(item, '{"page_id": "<page>"}'), '"<page>"',
                         coalesce(CAST(to_json(page_id) AS VARCHAR), 'null')) END
FROM good_lines JOIN shown_items USING (seq)
