-- The stored users, with each column set by the newest insert or update that holds it.
WITH versions AS (
    SELECT id, NULL AS seq, json_object('gender', gender, 'birthday', birthday) AS image
    FROM dim_user_info
    UNION ALL
    SELECT row_id, seq, image FROM shop_records WHERE table_name = 'user_info' AND op IN ('c', 'u')
)
SELECT id,
       last(image ->> '$.gender' ORDER BY seq NULLS FIRST)
           FILTER (json_exists(image, '$.gender')) AS gender,
       last(image ->> '$.birthday' ORDER BY seq NULLS FIRST)
           FILTER (json_exists(image, '$.birthday')) AS birthday,
       last(image ->> '$.user_level' ORDER BY seq NULLS FIRST)
           FILTER (json_exists(image, '$.user_level')) AS user_level,
       max(seq) AS last_seq
FROM versions GROUP BY id
