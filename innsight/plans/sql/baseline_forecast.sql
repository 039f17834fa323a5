-- Trend line plus mean calendar-month residual on the website revenue series.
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
),
v AS (SELECT hotel_code, ds, y, CAST((year(ds) - 1970) * 12 + month(ds) - 1 AS DOUBLE) AS t
      FROM split WHERE y IS NOT NULL),
line AS (SELECT hotel_code, COALESCE(regr_slope(y, t), 0) AS b, AVG(y) AS ybar, AVG(t) AS tbar
         FROM v GROUP BY 1),
coef AS (SELECT hotel_code, b, ybar - b * tbar AS a FROM line),
season AS (SELECT v.hotel_code, month(v.ds) AS mo, AVG(v.y - (c.a + c.b * v.t)) AS s
           FROM v JOIN coef c ON c.hotel_code = v.hotel_code GROUP BY 1, 2),
fc AS (
  SELECT p.hotel_code, p.ds, p.y,
         c.a + c.b * CAST((year(p.ds) - 1970) * 12 + month(p.ds) - 1 AS DOUBLE) + COALESCE(se.s, 0) AS yhat,
         p.split
  FROM split p JOIN coef c ON c.hotel_code = p.hotel_code
  LEFT JOIN season se ON se.hotel_code = p.hotel_code AND se.mo = month(p.ds)
)
SELECT hotel_code, ds, y, yhat, split FROM fc
