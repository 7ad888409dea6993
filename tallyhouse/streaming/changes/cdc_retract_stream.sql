-- The brand table's changes as adds and retractions.
WITH brands AS (
    SELECT * FROM records WHERE database_name = 'shop' AND table_name = 'base_trademark'
), sides AS (
    SELECT seq, true AS is_add, new AS side FROM brands WHERE op IN ('c', 'r', 'u')
    UNION ALL
    SELECT seq, false, old FROM brands WHERE op IN ('u', 'd')
)
SELECT seq, is_add, side ->> '$.id' AS id, side ->> '$.tm_name' AS tm_name,
       side ->> '$.logo_url' AS logo_url
FROM sides WHERE id IS NOT NULL
