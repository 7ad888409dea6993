-- The share of each brand's buyers with two or more orders of it.
WITH brand_buyers AS (
    SELECT tm_id, user_id, count(DISTINCT order_id) AS n_orders
    FROM newest_lines l JOIN newest_headers h ON h.id = l.order_id
    JOIN skus k ON k.id = CAST(l.sku_id AS VARCHAR)
    WHERE tm_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT tm_id, tm_name, count(*) AS n_buyers, count(*) FILTER (n_orders > 1) AS n_repeat_buyers,
       n_repeat_buyers / n_buyers AS repurchase_rate
FROM brand_buyers LEFT JOIN dim_base_trademark b ON b.id = CAST(tm_id AS VARCHAR)
GROUP BY tm_id, tm_name
