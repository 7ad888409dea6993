-- The brands that exist after all changes.
SELECT row_id AS id, image ->> '$.tm_name' AS tm_name, image ->> '$.logo_url' AS logo_url
FROM last_shop_records WHERE table_name = 'base_trademark' AND op <> 'd'
