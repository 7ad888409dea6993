-- The stored families and brands, followed by their changes.
SELECT 'snapshot' AS phase, 'spu_info' AS table_name, id AS row_id, CAST(0 AS BIGINT) AS seq,
       'insert' AS change_type, NULL AS name_before, spu_name AS name_after
FROM dim_spu_info
UNION ALL
SELECT 'snapshot', 'base_trademark', id, 0, 'insert', NULL, tm_name FROM dim_base_trademark
UNION ALL
SELECT 'change', table_name, row_id, seq, change_type, old ->> name_path, new ->> name_path
FROM shop_records
JOIN (VALUES ('spu_info', '$.spu_name'), ('base_trademark', '$.tm_name')) t(table_name, name_path)
    USING (table_name)
WHERE op <> 'r'
