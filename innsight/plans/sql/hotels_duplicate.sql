-- Hotel rows whose exact, non-NULL code is carried by two or more rows.
SELECT * FROM hotel
WHERE code IN (SELECT code FROM hotel WHERE code IS NOT NULL GROUP BY code HAVING COUNT(*) > 1)
