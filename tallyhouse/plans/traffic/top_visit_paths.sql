-- The hundred most common page sequences of whole visits.
WITH steps AS (
    SELECT *, coalesce(page_id, '?') AS page FROM views
    QUALIFY page IS DISTINCT FROM lag(page) OVER (PARTITION BY mid, visit_no ORDER BY ts, seq)
), paths AS (
    SELECT string_agg(page, '>' ORDER BY ts, seq) AS page_path FROM steps GROUP BY mid, visit_no
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, page_path) AS INT) AS place, page_path,
       count(*) AS n_visits, count(*) / (SELECT count(*) FROM paths) AS share
FROM paths GROUP BY page_path QUALIFY place <= 100
