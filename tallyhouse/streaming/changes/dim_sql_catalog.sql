-- Every product that the feed has written, with the names of its family, brand and category.
WITH stored AS (
    SELECT sink_table, row_key,
           map_from_entries(list((column_name, cell_value)) FILTER (cell_value IS NOT NULL)) AS cell
    FROM (SELECT DISTINCT sink_table, row_key FROM upserts)
    LEFT JOIN cells USING (sink_table, row_key)
    GROUP BY ALL
)
SELECT k.row_key AS sku_id, k.cell['sku_name'] AS sku_name, k.cell['spu_id'] AS spu_id,
       f.cell['spu_name'] AS spu_name, k.cell['tm_id'] AS tm_id, b.cell['tm_name'] AS tm_name,
       b.cell['logo_url'] AS logo_url, k.cell['category3_id'] AS category3_id,
       c.cell['name'] AS category3_name
FROM stored k
LEFT JOIN stored f ON f.sink_table = 'dim_spu_info' AND f.row_key = k.cell['spu_id']
LEFT JOIN stored b ON b.sink_table = 'dim_base_trademark' AND b.row_key = k.cell['tm_id']
LEFT JOIN stored c ON c.sink_table = 'dim_base_category3' AND c.row_key = k.cell['category3_id']
WHERE k.sink_table = 'dim_sku_info'
