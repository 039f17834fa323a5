-- Train and test months of each website revenue series with at least 6 rows.
WITH m AS (
SELECT h.code AS hotel_code, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.traffic) AS BIGINT) AS visits,
       CAST(SUM(f.booking) AS BIGINT) AS bookings,
       CAST(SUM(f.room_nights) AS BIGINT) AS room_nights,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM visit_revenue f JOIN hotel h ON h.id = f.hotel_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01'
GROUP BY 1, 2
),
s AS (
  SELECT hotel_code, ds, revenue AS y,
         COUNT(*) OVER (PARTITION BY hotel_code) AS n,
         ROW_NUMBER() OVER (PARTITION BY hotel_code ORDER BY ds) AS rn
  FROM m
),
split AS (
  SELECT hotel_code, ds, y, CASE WHEN rn <= floor(n * 0.75) THEN 'train' ELSE 'test' END AS split
  FROM s WHERE n >= 6
)
SELECT hotel_code, ds, y, split FROM split
