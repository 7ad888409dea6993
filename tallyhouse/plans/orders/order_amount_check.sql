-- Header amounts that are not the sum of the order's lines.
WITH sums AS (
    SELECT order_id, sum(order_price * sku_num) AS listed, sum(split_activity_amount) AS activity,
           sum(split_coupon_amount) AS coupon, coalesce(sum(split_total_amount), 0) AS net
    FROM newest_lines GROUP BY order_id
), checks AS (
    SELECT order_id,
           unnest(['original_total_amount', 'activity_reduce_amount', 'coupon_reduce_amount',
                   'total_amount']) AS amount_name,
           unnest([original_total_amount, activity_reduce_amount, coupon_reduce_amount,
                   total_amount]) AS stated,
           unnest([listed, activity, coupon, net + coalesce(feight_fee, 0)]) AS summed
    FROM newest_headers JOIN sums ON id = order_id
)
SELECT order_id, amount_name, CAST(coalesce(stated, 0) AS DECIMAL(16, 2)) AS header_amount,
       CAST(coalesce(summed, 0) AS DECIMAL(26, 2)) AS lines_amount,
       CAST(header_amount - lines_amount AS DECIMAL(26, 2)) AS difference
FROM checks WHERE difference <> 0
