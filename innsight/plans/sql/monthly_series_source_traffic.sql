-- Sums per hotel code, traffic source name and month over January 2022 to December 2024, active coded hotels.
SELECT h.code AS hotel_code, s.name AS source, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.visits) AS BIGINT) AS visits,
       CAST(SUM(f.booking) AS BIGINT) AS bookings,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM source_traffic f JOIN hotel h ON h.id = f.hotel_id JOIN traffic_source s ON s.id = f.source_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01' AND s.name IS NOT NULL
GROUP BY 1, 2, 3
