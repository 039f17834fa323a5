-- Hotel rows whose active flag is false; NULL status is neither.
SELECT * FROM hotel WHERE is_active = false
