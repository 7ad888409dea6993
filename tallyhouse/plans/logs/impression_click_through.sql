-- Click rate by kind of placement and position.
SELECT kind, pos, count(*) AS n_impressions, count(*) FILTER (clicked) AS n_clicks,
       n_clicks / n_impressions AS click_rate
FROM impressions GROUP BY kind, pos
