-- Codes carried by two or more hotel rows, with their row count.
SELECT code, CAST(COUNT(*) AS BIGINT) AS n_hotels
FROM hotel WHERE code IS NOT NULL GROUP BY code HAVING COUNT(*) > 1
