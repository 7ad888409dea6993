-- Sales for every subset of province, category and brand.
SELECT CAST(grouping(province_id, category3_id, tm_id) AS INT) AS rolled_up,
       province_id, category3_id, tm_id, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT user_id) AS n_buyers, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS n_pieces,
       CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(26, 2)) AS revenue
FROM newest_lines l JOIN newest_headers h ON h.id = l.order_id
LEFT JOIN skus k ON k.id = CAST(l.sku_id AS VARCHAR)
GROUP BY CUBE (province_id, category3_id, tm_id) HAVING count(*) > 0
