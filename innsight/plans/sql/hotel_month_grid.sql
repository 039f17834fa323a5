-- Each active hotel times each of the six months before January 2025.
SELECT h.id AS hotel_id, h.code AS hotel_code, CAST(m.month_start AS DATE) AS month_start
FROM hotel h
CROSS JOIN (VALUES ('2024-07-01'), ('2024-08-01'), ('2024-09-01'), ('2024-10-01'),
                   ('2024-11-01'), ('2024-12-01')) AS m(month_start)
WHERE h.is_active = true
