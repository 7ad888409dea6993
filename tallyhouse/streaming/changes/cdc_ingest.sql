-- The shop database's sound records. The spelling of the two JSON columns is free.
SELECT seq, database_name, table_name, change_type, image ->> '$.id' AS row_id,
       CAST(len(json_keys(coalesce(old, '{}'))) AS INT) AS before_fields,
       CAST(len(json_keys(coalesce(new, '{}'))) AS INT) AS after_fields,
       coalesce(before_image, '{}') AS before_json, coalesce(after_image, '{}') AS after_json
FROM records
WHERE database_name = 'shop' AND change_type IS NOT NULL
  AND (before_image IS NULL) = (old IS NULL) AND (after_image IS NULL) = (new IS NULL)
