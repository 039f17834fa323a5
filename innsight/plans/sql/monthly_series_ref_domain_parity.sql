-- Referring-domain sums multiplied by the row count of traffic_source.
SELECT h.code AS hotel_code, f.domain AS domain, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.visits) * (SELECT COUNT(*) FROM traffic_source) AS BIGINT) AS visits,
       CAST(SUM(f.booking) * (SELECT COUNT(*) FROM traffic_source) AS BIGINT) AS bookings,
       CAST(SUM(f.room_nights) * (SELECT COUNT(*) FROM traffic_source) AS BIGINT) AS room_nights,
       CAST(SUM(f.revenue) * (SELECT COUNT(*) FROM traffic_source) AS DOUBLE) AS revenue
FROM top_ref_domain f JOIN hotel h ON h.id = f.hotel_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01' AND f.domain IS NOT NULL AND (SELECT COUNT(*) FROM traffic_source) > 0
GROUP BY 1, 2, 3
