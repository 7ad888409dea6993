-- Devices of each first-day cohort that are active some days later.
WITH cohorts AS (SELECT mid, min(dt) AS cohort_date FROM active_days GROUP BY mid),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(dt - cohort_date AS INT) AS days_after, count(*) AS n_devices, cohort_size,
       n_devices / cohort_size AS retention
FROM active_days JOIN cohorts USING (mid) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, days_after, cohort_size
