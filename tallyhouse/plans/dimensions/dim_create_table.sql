-- The columns of the tables that the safe dimension rules declare, in order of first mention.
WITH declared AS (
    SELECT seq, lower(sink_table) AS sink_table, lower(coalesce(primary_key, 'id')) AS key_name,
           [lower(trim(name)) FOR name IN string_split(sink_columns, ',')] AS names
    FROM rule_records
    WHERE op <> 'd' AND sink_type = 'hbase' AND regexp_full_match(sink_table, '\w+')
      AND regexp_full_match(sink_columns, ' *\w+ *(, *\w+ *)*')
), mentions AS (
    SELECT sink_table, seq, unnest(names) AS column_name, generate_subscripts(names, 1) AS place,
           first(key_name) OVER (PARTITION BY sink_table ORDER BY seq) AS key_name
    FROM declared
)
SELECT sink_table, column_name,
       CAST(row_number() OVER (PARTITION BY sink_table ORDER BY min((seq, place))) AS INT)
           AS ordinal,
       'string' AS data_type, column_name = key_name AS is_key
FROM mentions GROUP BY sink_table, column_name, key_name
