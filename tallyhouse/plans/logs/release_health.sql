-- Launches, load time and errors per day and app version.
SELECT dt, doc ->> '$.common.app_version' AS app_version, count(*) AS n_lines,
       count(*) FILTER (is_launch) AS n_launches,
       count(*) FILTER (json_type(doc, '$.err') = 'OBJECT') AS n_errors,
       count(DISTINCT mid) AS n_devices,
       count(DISTINCT mid) FILTER (json_type(doc, '$.err') = 'OBJECT') AS n_error_devices,
       avg(TRY_CAST(regexp_extract(doc ->> '$.start.load_ms', '^-?[0-9]+$') AS BIGINT))
           AS mean_load_ms
FROM good_lines GROUP BY ALL
