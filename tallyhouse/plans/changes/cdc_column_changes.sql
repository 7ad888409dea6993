-- The columns that each update changed. Numbers lose their trailing fractional zeros.
WITH updates AS (
    SELECT *, unnest(list_distinct(json_keys(old) || json_keys(new))) AS column_name
    FROM records WHERE op = 'u' AND old IS NOT NULL AND new IS NOT NULL
)
SELECT seq, topic, new ->> '$.id' AS row_id, column_name,
       CASE WHEN json_type(before_image, column_name) = 'DOUBLE'
            THEN rtrim(rtrim(old ->> column_name, '0'), '.')
            ELSE before_image ->> column_name END AS old_value,
       CASE WHEN json_type(after_image, column_name) = 'DOUBLE'
            THEN rtrim(rtrim(new ->> column_name, '0'), '.')
            ELSE after_image ->> column_name END AS new_value
FROM updates WHERE old_value IS DISTINCT FROM new_value
