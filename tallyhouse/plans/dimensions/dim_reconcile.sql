-- Stored dimension rows against the source's current rows.
WITH stored(dim_table, id, cells) AS (
    SELECT 'dim_user_info', id, to_json(d) FROM dim_user_info d
    UNION ALL
    SELECT 'dim_base_province', id, to_json(d) FROM dim_base_province d
    UNION ALL
    SELECT 'dim_sku_info', id, to_json(d) FROM dim_sku_info d
    UNION ALL
    SELECT 'dim_spu_info', id, to_json(d) FROM dim_spu_info d
    UNION ALL
    SELECT 'dim_base_category3', id, to_json(d) FROM dim_base_category3 d
    UNION ALL
    SELECT 'dim_base_trademark', id, to_json(d) FROM dim_base_trademark d
), source AS (
    SELECT 'dim_' || table_name AS dim_table, row_id AS id, image FROM last_shop_records
    WHERE op <> 'd' AND table_name IN ('user_info', 'base_province', 'sku_info', 'spu_info',
                                       'base_category3', 'base_trademark')
), compared AS (
    SELECT *, [name FOR name IN json_keys(cells)
               IF (cells ->> name) IS DISTINCT FROM (image ->> name)] AS differing
    FROM stored FULL JOIN source USING (dim_table, id)
)
SELECT dim_table, id,
       CASE WHEN cells IS NULL THEN 'missing' WHEN image IS NULL THEN 'surplus'
            WHEN len(differing) > 0 THEN 'stale' END AS issue,
       CASE WHEN issue = 'stale' THEN array_to_string(list_sort(differing), ',') END
           AS stale_columns
FROM compared WHERE issue IS NOT NULL
