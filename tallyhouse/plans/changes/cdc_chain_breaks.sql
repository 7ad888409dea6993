-- Records that do not follow from the previous record of their row.
WITH chained AS (
    SELECT *, lag(seq) OVER history AS previous_seq,
           coalesce(lag(op) OVER history <> 'd', false) AS is_live,
           CASE WHEN is_live THEN lag(after_image) OVER history END AS known,
           CASE WHEN old IS NOT NULL THEN before_image END AS claimed
    FROM keyed_records WINDOW history AS (PARTITION BY topic, row_id ORDER BY seq)
)
SELECT seq, topic, row_id, previous_seq,
       CASE WHEN op = 'c' AND is_live THEN 'double_insert'
            WHEN op IN ('c', 'r') THEN NULL
            WHEN NOT is_live THEN 'unknown_row'
            WHEN claimed IS NULL OR list_bool_or([
                regexp_replace(coalesce(json_extract(claimed, key), 'null'), '\.0$', '')
                    <> regexp_replace(coalesce(json_extract(known, key), 'null'), '\.0$', '')
                FOR key IN json_keys(claimed) || json_keys(known)
            ]) THEN 'gap' END AS problem
FROM chained WHERE problem IS NOT NULL
