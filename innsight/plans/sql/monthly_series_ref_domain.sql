-- Sums per hotel code, referring domain and month over January 2022 to December 2024, active coded hotels.
SELECT h.code AS hotel_code, f.domain AS domain, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.visits) AS BIGINT) AS visits,
       CAST(SUM(f.booking) AS BIGINT) AS bookings,
       CAST(SUM(f.room_nights) AS BIGINT) AS room_nights,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM top_ref_domain f JOIN hotel h ON h.id = f.hotel_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01' AND f.domain IS NOT NULL
GROUP BY 1, 2, 3
