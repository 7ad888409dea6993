-- Pairs and triples of products in five or more orders, counted by brute force.
WITH members AS (
    SELECT DISTINCT order_id, sku_id FROM newest_lines
    WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
), items AS (
    SELECT *, count(DISTINCT order_id) OVER () AS n,
           count(*) OVER (PARTITION BY sku_id) / n AS share
    FROM members
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, CAST(NULL AS BIGINT) AS sku_c, count(*) AS n_orders,
       count(*) / any_value(a.n) / any_value(a.share * b.share) AS lift
FROM items a JOIN items b ON b.order_id = a.order_id AND b.sku_id > a.sku_id
GROUP BY a.sku_id, b.sku_id HAVING count(*) >= 5
UNION ALL
SELECT a.sku_id, b.sku_id, c.sku_id, count(*),
       count(*) / any_value(a.n) / any_value(list_product(list_sort([a.share, b.share, c.share])))
FROM items a JOIN items b ON b.order_id = a.order_id AND b.sku_id > a.sku_id
JOIN items c ON c.order_id = a.order_id AND c.sku_id > b.sku_id
GROUP BY a.sku_id, b.sku_id, c.sku_id HAVING count(*) >= 5
