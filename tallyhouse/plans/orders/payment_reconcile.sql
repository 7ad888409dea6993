-- Each order's amount against the sum of its payments.
SELECT coalesce(h.id, p.order_id) AS order_id, h.total_amount AS order_amount,
       count(p.id) AS n_payments,
       CAST(coalesce(sum(p.total_amount), 0) AS DECIMAL(26, 2)) AS paid_amount,
       CASE WHEN h.id IS NULL THEN 'no_order' WHEN n_payments = 0 THEN 'unpaid'
            WHEN order_amount IS NULL THEN 'unknown_amount'
            WHEN paid_amount = order_amount THEN 'settled'
            WHEN paid_amount < order_amount THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM newest_headers h FULL JOIN newest_payments p ON p.order_id = h.id
GROUP BY h.id, p.order_id, h.total_amount
