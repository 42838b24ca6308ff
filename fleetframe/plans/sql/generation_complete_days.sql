SELECT site_id, CAST(ts AS DATE) AS day, CAST(count(DISTINCT ts) AS INTEGER) AS hours, count(DISTINCT ts) = 24 AS complete
FROM generation_hourly
GROUP BY 1, 2
