-- Orders by their buyer's gender and age band.
SELECT gender AS user_gender, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band,
       count(*) AS n_orders, count(DISTINCT user_id) AS n_buyers,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS total_amount
FROM newest_headers h LEFT JOIN users u ON u.id = CAST(h.user_id AS VARCHAR) GROUP BY ALL
