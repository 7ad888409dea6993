-- Distinct devices in the 1, 7 and 28 days that end with each active day.
SELECT d.dt, count(DISTINCT mid) FILTER (a.dt = d.dt) AS active_1d,
       count(DISTINCT mid) FILTER (a.dt > d.dt - 7) AS active_7d,
       count(DISTINCT mid) AS active_28d, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT dt FROM active_days) d JOIN active_days a ON a.dt BETWEEN d.dt - 27 AND d.dt
GROUP BY d.dt
