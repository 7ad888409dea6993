-- Traffic and bounce rate per day and channel.
SELECT dt, channel, count(*) AS n_views, count(DISTINCT mid) AS n_devices,
       count(*) FILTER (is_entry) AS n_entries, count(*) FILTER (is_visit) AS n_unique_visits,
       count(*) FILTER (outcome <> 'stayed') AS n_bounces,
       n_bounces / nullif(n_entries, 0) AS bounce_rate
FROM views GROUP BY dt, channel
