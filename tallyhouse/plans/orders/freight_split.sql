-- Freight divided by weight in whole cents, with the rest going to the heaviest line.
WITH amounts AS (
    SELECT l.id AS detail_id, order_id, CAST(feight_fee * 100::HUGEINT AS HUGEINT) AS fee,
           CAST(greatest(split_total_amount, 0) * 100::HUGEINT AS HUGEINT) AS amount
    FROM newest_lines l JOIN newest_headers h ON h.id = l.order_id
), weights AS (
    SELECT *, if(max(amount) OVER (PARTITION BY order_id) = 0, 1, amount) AS weight
    FROM amounts
), shares AS (
    SELECT *, fee * weight // sum(weight) OVER (PARTITION BY order_id) AS cents,
           row_number() OVER (PARTITION BY order_id ORDER BY weight DESC, detail_id) = 1 AS heaviest
    FROM weights
)
SELECT detail_id, order_id,
       CAST(0.01 * CAST(cents + if(heaviest, fee - sum(cents) OVER (PARTITION BY order_id), 0)
                        AS BIGINT) AS DECIMAL(16, 2)) AS split_feight_fee
FROM shares
