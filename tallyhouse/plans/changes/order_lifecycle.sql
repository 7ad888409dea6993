-- Each order's current status, and when it first reached each stage.
WITH orders AS (
    SELECT *, CASE WHEN op <> 'd' THEN image ->> '$.order_status' END AS stage
    FROM shop_records WHERE table_name = 'order_info'
)
SELECT row_id AS order_id, arg_max_null(image ->> '$.order_status', seq) AS order_status,
       arg_max(op, seq) = 'd' AS is_deleted,
       min(captured_at) FILTER (stage = 'created') AS created_at,
       min(captured_at) FILTER (stage = 'paid') AS paid_at,
       min(captured_at) FILTER (stage = 'shipped') AS shipped_at,
       min(captured_at) FILTER (stage = 'delivered') AS delivered_at,
       min(captured_at) FILTER (stage = 'cancelled') AS cancelled_at,
       min(captured_at) FILTER (stage = 'refunded') AS refunded_at
FROM orders GROUP BY row_id
