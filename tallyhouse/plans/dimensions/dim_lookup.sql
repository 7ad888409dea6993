-- Product views with their product, brand and province.
SELECT v.seq, v.sku_id, k.id IS NOT NULL AS sku_found, k.sku_name, k.tm_id, b.tm_name,
       p.name AS province_name
FROM dwd_page_log v
LEFT JOIN skus k ON k.id = CAST(v.sku_id AS VARCHAR)
LEFT JOIN dim_base_trademark b ON b.id = CAST(k.tm_id AS VARCHAR)
LEFT JOIN dim_base_province p ON p.id = CAST(v.province_id AS VARCHAR)
WHERE v.sku_id IS NOT NULL
