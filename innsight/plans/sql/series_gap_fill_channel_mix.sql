-- Channel-mix revenue series with absent months between first and last added as empty.
WITH m AS (
SELECT h.code AS hotel_code, c.name AS channel_type, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.room_nights) AS BIGINT) AS room_nights,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM channel_mix f JOIN hotel h ON h.id = f.hotel_id JOIN channel_type c ON c.id = f.channel_type_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01' AND c.name IS NOT NULL
GROUP BY 1, 2, 3
),
spans AS (SELECT hotel_code, channel_type, MIN(ds) AS lo, MAX(ds) AS hi FROM m GROUP BY 1, 2),
grid AS (
  SELECT hotel_code, channel_type, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS ds
  FROM spans
)
SELECT g.hotel_code, g.channel_type, g.ds, m.revenue AS y, m.ds IS NULL AS filled
FROM grid g LEFT JOIN m ON m.hotel_code = g.hotel_code AND m.channel_type = g.channel_type AND m.ds = g.ds
