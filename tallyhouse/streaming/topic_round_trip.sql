-- Every payment unchanged, with the number of its non-null columns.
SELECT *, CAST(list_count([CAST(seq AS VARCHAR), CAST(id AS VARCHAR), CAST(order_id AS VARCHAR),
                           CAST(user_id AS VARCHAR), CAST(total_amount AS VARCHAR), subject,
                           payment_type, create_time, callback_time]) AS INT) AS n_fields
FROM dwd_payment_info
