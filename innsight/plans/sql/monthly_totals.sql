-- Website sums per hotel and month, all dates; an empty sum is 0.
SELECT hotel_id, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(COALESCE(SUM(traffic), 0) AS BIGINT) AS total_traffic,
       CAST(COALESCE(SUM(booking), 0) AS BIGINT) AS total_booking,
       CAST(COALESCE(SUM(room_nights), 0) AS BIGINT) AS total_room_nights,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28, 2)) AS total_revenue
FROM visit_revenue GROUP BY 1, 2
