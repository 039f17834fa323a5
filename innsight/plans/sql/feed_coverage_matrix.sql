-- Per active hotel and recent month, whether each feed has usable data.
WITH months AS (SELECT CAST(m AS DATE) AS month_start FROM (VALUES ('2024-07-01'), ('2024-08-01'), ('2024-09-01'), ('2024-10-01'), ('2024-11-01'), ('2024-12-01')) AS t(m)),
active AS (SELECT id AS hotel_id, code AS hotel_code FROM hotel WHERE is_active = true),
u_channel_mix AS (SELECT DISTINCT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start FROM channel_mix f WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01'),
u_visit_revenue AS (SELECT hotel_id, month_start FROM (SELECT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start, COALESCE(SUM(f.traffic), 0) AS s_traffic, COALESCE(SUM(f.revenue), 0) AS s_revenue FROM visit_revenue f WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' GROUP BY 1, 2) WHERE NOT (s_traffic = 0 AND s_revenue = 0)),
u_source_traffic AS (SELECT hotel_id, month_start FROM (SELECT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start, COALESCE(SUM(f.visits), 0) AS s_visits, COALESCE(SUM(f.revenue), 0) AS s_revenue FROM source_traffic f WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' GROUP BY 1, 2) WHERE NOT (s_visits = 0 AND s_revenue = 0)),
u_ref_domain AS (SELECT hotel_id, month_start FROM (SELECT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start, COALESCE(SUM(f.visits), 0) AS s_visits, COALESCE(SUM(f.booking), 0) AS s_booking, COALESCE(SUM(f.room_nights), 0) AS s_room_nights, COALESCE(SUM(f.revenue), 0) AS s_revenue FROM top_ref_domain f WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' GROUP BY 1, 2) WHERE NOT (s_visits = 0 AND s_booking = 0 AND s_room_nights = 0 AND s_revenue = 0)),
u_paid_search AS (SELECT DISTINCT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start FROM paid_media f JOIN media_channel mc ON mc.id = f.media_id WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' AND mc.name = 'PAID SEARCH'),
u_paid_social AS (SELECT DISTINCT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start FROM paid_media f JOIN media_channel mc ON mc.id = f.media_id WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' AND mc.name = 'PAID SOCIAL'),
u_display_ads AS (SELECT DISTINCT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start FROM paid_media f JOIN media_channel mc ON mc.id = f.media_id WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' AND mc.name = 'DISPLAY ADS'),
u_ota AS (SELECT DISTINCT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start FROM paid_media f JOIN media_channel mc ON mc.id = f.media_id WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' AND mc.name = 'OTA'),
u_metasearch AS (SELECT DISTINCT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start FROM paid_media f JOIN media_channel mc ON mc.id = f.media_id WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' AND mc.name = 'METASEARCH'),
u_sponsored_listing AS (SELECT DISTINCT f.hotel_id, CAST(date_trunc('month', f.date) AS DATE) AS month_start FROM paid_media f JOIN media_channel mc ON mc.id = f.media_id WHERE f.date >= DATE '2024-07-01' AND f.date < DATE '2025-01-01' AND mc.name = 'SPONSORED LISTING')
SELECT a.hotel_id, a.hotel_code, strftime(m.month_start, '%Y-%m') AS month,
       u_channel_mix.hotel_id IS NOT NULL AS channel_mix,
       u_visit_revenue.hotel_id IS NOT NULL AS visit_revenue,
       u_source_traffic.hotel_id IS NOT NULL AS source_traffic,
       u_ref_domain.hotel_id IS NOT NULL AS ref_domain,
       u_paid_search.hotel_id IS NOT NULL AS paid_search,
       u_paid_social.hotel_id IS NOT NULL AS paid_social,
       u_display_ads.hotel_id IS NOT NULL AS display_ads,
       u_ota.hotel_id IS NOT NULL AS ota,
       u_metasearch.hotel_id IS NOT NULL AS metasearch,
       u_sponsored_listing.hotel_id IS NOT NULL AS sponsored_listing
FROM active a CROSS JOIN months m
LEFT JOIN u_channel_mix ON u_channel_mix.hotel_id = a.hotel_id AND u_channel_mix.month_start = m.month_start
LEFT JOIN u_visit_revenue ON u_visit_revenue.hotel_id = a.hotel_id AND u_visit_revenue.month_start = m.month_start
LEFT JOIN u_source_traffic ON u_source_traffic.hotel_id = a.hotel_id AND u_source_traffic.month_start = m.month_start
LEFT JOIN u_ref_domain ON u_ref_domain.hotel_id = a.hotel_id AND u_ref_domain.month_start = m.month_start
LEFT JOIN u_paid_search ON u_paid_search.hotel_id = a.hotel_id AND u_paid_search.month_start = m.month_start
LEFT JOIN u_paid_social ON u_paid_social.hotel_id = a.hotel_id AND u_paid_social.month_start = m.month_start
LEFT JOIN u_display_ads ON u_display_ads.hotel_id = a.hotel_id AND u_display_ads.month_start = m.month_start
LEFT JOIN u_ota ON u_ota.hotel_id = a.hotel_id AND u_ota.month_start = m.month_start
LEFT JOIN u_metasearch ON u_metasearch.hotel_id = a.hotel_id AND u_metasearch.month_start = m.month_start
LEFT JOIN u_sponsored_listing ON u_sponsored_listing.hotel_id = a.hotel_id AND u_sponsored_listing.month_start = m.month_start
