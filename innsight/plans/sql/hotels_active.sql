-- Hotel rows whose active flag is true.
SELECT * FROM hotel WHERE is_active = true ORDER BY id
