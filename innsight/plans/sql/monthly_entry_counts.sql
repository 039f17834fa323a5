-- Paid-media rows per hotel, channel name and month; unknown media ids drop out.
SELECT p.hotel_id, mc.name AS channel, CAST(date_trunc('month', p.date) AS DATE) AS month_start,
       CAST(COUNT(*) AS BIGINT) AS entries
FROM paid_media p JOIN media_channel mc ON mc.id = p.media_id
GROUP BY 1, 2, 3
