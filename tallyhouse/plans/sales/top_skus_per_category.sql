-- The ten products with the most revenue in each category.
WITH sold AS (
    SELECT category3_id, sku_id, k.sku_name, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS n_pieces,
           CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26, 2)) AS revenue
    FROM newest_lines l JOIN skus k ON k.id = CAST(l.sku_id AS VARCHAR)
    WHERE category3_id IS NOT NULL GROUP BY ALL
)
SELECT category3_id,
       CAST(row_number() OVER (PARTITION BY category3_id ORDER BY revenue DESC, sku_id) AS INT)
           AS place,
       c.name AS category3_name, sku_id, sku_name, n_pieces, revenue
FROM sold LEFT JOIN dim_base_category3 c ON c.id = CAST(category3_id AS VARCHAR)
QUALIFY place <= 10
