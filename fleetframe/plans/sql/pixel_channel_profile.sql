-- Count, mean, population deviation, range and 256-bin histogram per image and channel.
WITH p AS (SELECT DISTINCT * FROM pixels),
long AS (
  SELECT image_id, 'r' AS channel, r AS v FROM p UNION ALL
  SELECT image_id, 'g', g FROM p UNION ALL
  SELECT image_id, 'b', b FROM p UNION ALL
  SELECT image_id, 'grey', CAST(floor(0.299 * r + 0.587 * g + 0.114 * b + 0.5) AS INTEGER) FROM p
),
counts AS (SELECT image_id, channel, v, count(*) AS c FROM long GROUP BY ALL)
SELECT image_id, channel, count(*) AS pixels, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max,
  (SELECT list(coalesce(c.c, 0) ORDER BY i.i) FROM range(256) i(i)
     LEFT JOIN counts c ON c.image_id = l.image_id AND c.channel = l.channel AND c.v = i.i) AS hist
FROM long l GROUP BY image_id, channel
