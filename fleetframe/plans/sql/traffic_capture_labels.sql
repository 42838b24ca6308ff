-- Traffic class of each capture from keywords in its lower-cased name.
SELECT capture,
  CASE WHEN lower(capture) LIKE '%chat%' THEN 'chat'
       WHEN lower(capture) LIKE '%email%' THEN 'email'
       WHEN lower(capture) LIKE '%audio%' THEN 'audio'
       WHEN lower(capture) LIKE '%video%' THEN 'video'
       WHEN lower(capture) LIKE '%ftp%' OR lower(capture) LIKE '%file%' OR lower(capture) LIKE '%bittorrent%'
         THEN 'file_transfer'
       ELSE 'other' END AS label,
  starts_with(lower(capture), 'vpn') AS vpn,
  count(*) AS packets
FROM packets GROUP BY capture
