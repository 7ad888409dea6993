-- The versions of each product.
WITH states AS (
    SELECT row_id AS id, seq, captured_at,
           CASE WHEN op <> 'd'
                THEN image ->> ['$.sku_name', '$.category3_id', '$.spu_id', '$.tm_id'] END AS state
    FROM shop_records WHERE table_name = 'sku_info'
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq)
)
SELECT id, seq AS from_seq, lead(seq) OVER history AS to_seq, captured_at AS valid_from,
       lead(captured_at) OVER history AS valid_to, state[1] AS sku_name, state[2] AS category3_id,
       state[3] AS spu_id, state[4] AS tm_id
FROM turns WINDOW history AS (PARTITION BY id ORDER BY seq) QUALIFY state IS NOT NULL
