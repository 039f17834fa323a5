-- Sums per hotel code, booking channel name and month over January 2022 to December 2024, active coded hotels.
SELECT h.code AS hotel_code, c.name AS channel_type, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.room_nights) AS BIGINT) AS room_nights,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM channel_mix f JOIN hotel h ON h.id = f.hotel_id JOIN channel_type c ON c.id = f.channel_type_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01' AND c.name IS NOT NULL
GROUP BY 1, 2, 3
