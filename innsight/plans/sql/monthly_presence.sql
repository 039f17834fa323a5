-- Distinct hotel-months with at least one channel-mix row, all dates.
SELECT DISTINCT hotel_id, CAST(date_trunc('month', date) AS DATE) AS month_start FROM channel_mix
