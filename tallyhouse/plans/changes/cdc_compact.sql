-- The last record of each source row.
SELECT topic, row_id, seq, op, after_image, count(*) OVER history AS n_records
FROM keyed_records WINDOW history AS (PARTITION BY topic, row_id)
QUALIFY seq = max(seq) OVER history
