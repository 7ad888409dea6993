-- The keys that each dimension lacks, and the headers or lines that ask for them.
WITH known AS (SELECT k.* FROM newest_lines l JOIN skus k ON k.id = CAST(l.sku_id AS VARCHAR)),
misses(dim_table, lookup_key) AS (
    SELECT 'dim_user_info', f.user_id FROM newest_headers f
    ANTI JOIN dim_user_info d ON d.id = CAST(f.user_id AS VARCHAR)
    UNION ALL
    SELECT 'dim_base_province', f.province_id FROM newest_headers f
    ANTI JOIN dim_base_province d ON d.id = CAST(f.province_id AS VARCHAR)
    UNION ALL
    SELECT 'dim_sku_info', f.sku_id FROM newest_lines f
    ANTI JOIN dim_sku_info d ON d.id = CAST(f.sku_id AS VARCHAR)
    UNION ALL
    SELECT 'dim_spu_info', f.spu_id FROM known f
    ANTI JOIN dim_spu_info d ON d.id = CAST(f.spu_id AS VARCHAR)
    UNION ALL
    SELECT 'dim_base_category3', f.category3_id FROM known f
    ANTI JOIN dim_base_category3 d ON d.id = CAST(f.category3_id AS VARCHAR)
    UNION ALL
    SELECT 'dim_base_trademark', f.tm_id FROM known f
    ANTI JOIN dim_base_trademark d ON d.id = CAST(f.tm_id AS VARCHAR)
)
SELECT dim_table, lookup_key, count(*) AS n_facts FROM misses GROUP BY ALL
