-- The deleted users, and the rows that name them.
SELECT row_id AS user_id, row_id IN (SELECT id FROM dim_user_info) AS in_dimension,
       (SELECT count(*) FROM dwd_order_info t WHERE CAST(t.user_id AS VARCHAR) = row_id)
           AS n_order_rows,
       (SELECT count(*) FROM dwd_payment_info t WHERE CAST(t.user_id AS VARCHAR) = row_id)
           AS n_payment_rows,
       (SELECT count(*) FROM dwd_page_log t WHERE CAST(t.user_id AS VARCHAR) = row_id)
           AS n_page_rows
FROM last_shop_records WHERE table_name = 'user_info' AND op = 'd'
