-- The orders with no payment in their first thirty minutes.
SELECT id AS order_id, user_id, total_amount, create_ts + 1800000 AS deadline_ts
FROM placed_orders WHERE NOT paid
