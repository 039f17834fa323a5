-- Per preset and requested code, why each series is or is not scored.
WITH vr AS (
SELECT h.code AS hotel_code, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.traffic) AS BIGINT) AS visits,
       CAST(SUM(f.booking) AS BIGINT) AS bookings,
       CAST(SUM(f.room_nights) AS BIGINT) AS room_nights,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM visit_revenue f JOIN hotel h ON h.id = f.hotel_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01'
GROUP BY 1, 2
),
st AS (
SELECT h.code AS hotel_code, s.name AS source, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.visits) AS BIGINT) AS visits,
       CAST(SUM(f.booking) AS BIGINT) AS bookings,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM source_traffic f JOIN hotel h ON h.id = f.hotel_id JOIN traffic_source s ON s.id = f.source_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01' AND s.name IS NOT NULL
GROUP BY 1, 2, 3
),
trd AS (
SELECT h.code AS hotel_code, f.domain AS domain, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.visits) AS BIGINT) AS visits,
       CAST(SUM(f.booking) AS BIGINT) AS bookings,
       CAST(SUM(f.room_nights) AS BIGINT) AS room_nights,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM top_ref_domain f JOIN hotel h ON h.id = f.hotel_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01' AND f.domain IS NOT NULL
GROUP BY 1, 2, 3
),
cm AS (
SELECT h.code AS hotel_code, c.name AS channel_type, CAST(date_trunc('month', f.date) AS DATE) AS ds,
       CAST(SUM(f.room_nights) AS BIGINT) AS room_nights,
       CAST(SUM(f.revenue) AS DOUBLE) AS revenue
FROM channel_mix f JOIN hotel h ON h.id = f.hotel_id JOIN channel_type c ON c.id = f.channel_type_id
WHERE h.is_active = true AND h.code IS NOT NULL AND f.date >= DATE '2022-01-01' AND f.date < DATE '2025-01-01' AND c.name IS NOT NULL
GROUP BY 1, 2, 3
),
spans AS (SELECT hotel_code, channel_type, MIN(ds) AS lo, MAX(ds) AS hi FROM cm GROUP BY 1, 2),
grid AS (
  SELECT hotel_code, channel_type, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS ds
  FROM spans
),
filled AS (
  SELECT 'forecast_channel_mix_revenue' AS preset, g.hotel_code, g.channel_type AS dimension, g.ds, cm.revenue AS y
  FROM grid g LEFT JOIN cm ON cm.hotel_code = g.hotel_code AND cm.channel_type = g.channel_type AND cm.ds = g.ds
),
standard AS (
  SELECT 'forecast_visit_revenue_visits' AS preset, hotel_code, CAST(NULL AS VARCHAR) AS dimension, ds, CAST(visits AS DOUBLE) AS y FROM vr
  UNION ALL SELECT 'forecast_visit_revenue_bookings' AS preset, hotel_code, CAST(NULL AS VARCHAR) AS dimension, ds, CAST(bookings AS DOUBLE) AS y FROM vr
  UNION ALL SELECT 'forecast_visit_revenue_room_nights' AS preset, hotel_code, CAST(NULL AS VARCHAR) AS dimension, ds, CAST(room_nights AS DOUBLE) AS y FROM vr
  UNION ALL SELECT 'forecast_visit_revenue_revenue' AS preset, hotel_code, CAST(NULL AS VARCHAR) AS dimension, ds, CAST(revenue AS DOUBLE) AS y FROM vr
  UNION ALL SELECT 'forecast_source_traffic_visits' AS preset, hotel_code, source AS dimension, ds, CAST(visits AS DOUBLE) AS y FROM st
  UNION ALL SELECT 'forecast_source_traffic_bookings' AS preset, hotel_code, source AS dimension, ds, CAST(bookings AS DOUBLE) AS y FROM st
  UNION ALL SELECT 'forecast_source_traffic_revenue' AS preset, hotel_code, source AS dimension, ds, CAST(revenue AS DOUBLE) AS y FROM st
  UNION ALL SELECT 'forecast_ref_domain_visits' AS preset, hotel_code, domain AS dimension, ds, CAST(visits AS DOUBLE) AS y FROM trd
  UNION ALL SELECT 'forecast_ref_domain_bookings' AS preset, hotel_code, domain AS dimension, ds, CAST(bookings AS DOUBLE) AS y FROM trd
  UNION ALL SELECT 'forecast_ref_domain_room_nights' AS preset, hotel_code, domain AS dimension, ds, CAST(room_nights AS DOUBLE) AS y FROM trd
  UNION ALL SELECT 'forecast_ref_domain_revenue' AS preset, hotel_code, domain AS dimension, ds, CAST(revenue AS DOUBLE) AS y FROM trd
  UNION ALL SELECT 'forecast_channel_mix_room_nights' AS preset, hotel_code, channel_type AS dimension, ds, CAST(room_nights AS DOUBLE) AS y FROM cm
),
std_rows AS (
  SELECT preset, hotel_code, dimension, y,
         COUNT(*) OVER w AS n_points, COUNT(y) OVER w AS n_values,
         ROW_NUMBER() OVER (PARTITION BY preset, hotel_code, dimension ORDER BY ds) AS pos
  FROM standard WINDOW w AS (PARTITION BY preset, hotel_code, dimension)
),
f_rows AS (
  SELECT preset, hotel_code, dimension, y,
         COUNT(y) OVER w AS n_points, COUNT(y) OVER w AS n_values,
         CASE WHEN y IS NOT NULL THEN COUNT(y) OVER (PARTITION BY preset, hotel_code, dimension ORDER BY ds
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS pos
  FROM filled WINDOW w AS (PARTITION BY preset, hotel_code, dimension)
),
all_rows AS (SELECT * FROM std_rows UNION ALL SELECT * FROM f_rows),
per_series AS (
  SELECT preset, hotel_code, dimension, MAX(n_points) AS n_points, MAX(n_values) AS n_values,
         bool_or(pos > floor(n_points * 0.75) AND y IS NOT NULL) AS test_value
  FROM all_rows GROUP BY 1, 2, 3
),
codes AS (SELECT DISTINCT code AS hotel_code FROM hotel WHERE is_active = true AND code IS NOT NULL),
preset_names AS (SELECT * FROM (VALUES ('forecast_visit_revenue_visits'), ('forecast_visit_revenue_bookings'), ('forecast_visit_revenue_room_nights'), ('forecast_visit_revenue_revenue'), ('forecast_source_traffic_visits'), ('forecast_source_traffic_bookings'), ('forecast_source_traffic_revenue'), ('forecast_ref_domain_visits'), ('forecast_ref_domain_bookings'), ('forecast_ref_domain_room_nights'), ('forecast_ref_domain_revenue'), ('forecast_channel_mix_room_nights'), ('forecast_channel_mix_revenue')) AS t(preset))
SELECT preset, hotel_code, dimension,
       CASE WHEN n_points < 6 OR n_values < 2 THEN 'not_enough_data'
            WHEN NOT test_value THEN 'no_test_overlap' ELSE 'ok' END AS status,
       CAST(n_points AS BIGINT) AS n_points,
       CAST(CASE WHEN n_points >= 6 AND n_values >= 2 THEN n_points - floor(n_points * 0.75) END AS BIGINT) AS n_test
FROM per_series
UNION ALL
SELECT p.preset, c.hotel_code, CAST(NULL AS VARCHAR), 'no_data', CAST(0 AS BIGINT), CAST(NULL AS BIGINT)
FROM codes c CROSS JOIN preset_names p
LEFT JOIN (SELECT DISTINCT preset, hotel_code FROM per_series) s ON s.preset = p.preset AND s.hotel_code = c.hotel_code
WHERE s.hotel_code IS NULL
