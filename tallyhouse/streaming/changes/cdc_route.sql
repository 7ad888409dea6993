-- Each change with its route. The spelling of the JSON in `payload` is free.
WITH kept AS (
    SELECT *, [key FOR key IN json_keys(new)
               IF route <> 'dimension' OR list_contains(sink_columns, key)] AS keys
    FROM routed
)
SELECT seq, table_name, change_type, route,
       CASE WHEN route <> 'unrouted' THEN sink_table END AS sink_table,
       coalesce(array_to_string(list_sort(keys), ','), '') AS payload_keys,
       CASE WHEN route <> 'dimension' THEN after_image
            ELSE CAST(to_json(map(keys, [json_extract(after_image, key) FOR key IN keys]))
                      AS VARCHAR) END AS payload
FROM kept
