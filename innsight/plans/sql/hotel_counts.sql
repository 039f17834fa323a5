-- Row totals of the four registry listings.
SELECT 'all' AS listing, CAST(COUNT(*) AS BIGINT) AS n FROM hotel
UNION ALL SELECT 'active', CAST(COUNT(*) AS BIGINT) FROM hotel WHERE is_active = true
UNION ALL SELECT 'inactive', CAST(COUNT(*) AS BIGINT) FROM hotel WHERE is_active = false
UNION ALL SELECT 'duplicate', CAST(COUNT(*) AS BIGINT) FROM hotel
  WHERE code IN (SELECT code FROM hotel WHERE code IS NOT NULL GROUP BY code HAVING COUNT(*) > 1)
