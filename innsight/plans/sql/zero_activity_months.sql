-- Hotel-months with rows whose watched sums are all zero, per feed table, all dates.
SELECT 'visit_revenue' AS feed, hotel_id, CAST(date_trunc('month', date) AS DATE) AS month_start
FROM visit_revenue GROUP BY 2, 3
HAVING COALESCE(SUM(traffic), 0) = 0 AND COALESCE(SUM(revenue), 0) = 0
UNION ALL
SELECT 'source_traffic', hotel_id, CAST(date_trunc('month', date) AS DATE)
FROM source_traffic GROUP BY 2, 3
HAVING COALESCE(SUM(visits), 0) = 0 AND COALESCE(SUM(revenue), 0) = 0
UNION ALL
SELECT 'top_ref_domain', hotel_id, CAST(date_trunc('month', date) AS DATE)
FROM top_ref_domain GROUP BY 2, 3
HAVING COALESCE(SUM(visits), 0) = 0 AND COALESCE(SUM(booking), 0) = 0
   AND COALESCE(SUM(room_nights), 0) = 0 AND COALESCE(SUM(revenue), 0) = 0
