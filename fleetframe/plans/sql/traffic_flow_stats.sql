-- Per directed flow: packets, bytes and nine statistics of packet size and
-- inter-arrival time; flows of at least 3 packets.  Moments use two passes.
WITH gapped AS (
  SELECT capture, src, dst, CAST(length AS DOUBLE) AS size,
         time - lag(time) OVER (PARTITION BY capture, src, dst ORDER BY time, packet_id) AS iat
  FROM packets
),
long AS (
  SELECT capture, src, dst, 'size' AS v, size AS x FROM gapped
  UNION ALL
  SELECT capture, src, dst, 'iat', iat FROM gapped WHERE iat IS NOT NULL
),
m AS (
  SELECT capture, src, dst, v, count(*) AS n, avg(x) AS mean FROM long GROUP BY ALL
),
c AS (
  SELECT l.capture, l.src, l.dst, l.v, m.n, m.mean,
         stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75,
         avg(power(x - m.mean, 2)) AS m2, avg(power(x - m.mean, 3)) AS m3, avg(power(x - m.mean, 4)) AS m4
  FROM long l JOIN m USING (capture, src, dst, v)
  GROUP BY l.capture, l.src, l.dst, l.v, m.n, m.mean
),
s AS (
  SELECT *,
    CASE WHEN n <= 2 OR m2 = 0 THEN 0.0
         ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew,
    CASE WHEN n <= 3 OR m2 = 0 THEN 0.0
         ELSE ((n + 1.0) * (m4 / (m2 * m2) - 3.0) + 6.0) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END AS kurt
  FROM c
),
base AS (
  SELECT capture, src, dst, count(*) AS packets, sum(size)::BIGINT AS bytes
  FROM gapped GROUP BY ALL HAVING count(*) >= 3
)
SELECT b.capture, b.src, b.dst, b.packets, b.bytes,
  z.mean AS size_mean, coalesce(z.std, 0) AS size_std, z.mn AS size_min, z.mx AS size_max,
  z.median AS size_median, z.p25 AS size_p25, z.p75 AS size_p75, z.skew AS size_skew, z.kurt AS size_kurt,
  coalesce(i.mean, 0) AS iat_mean, coalesce(i.std, 0) AS iat_std, coalesce(i.mn, 0) AS iat_min,
  coalesce(i.mx, 0) AS iat_max, coalesce(i.median, 0) AS iat_median, coalesce(i.p25, 0) AS iat_p25,
  coalesce(i.p75, 0) AS iat_p75, coalesce(i.skew, 0) AS iat_skew, coalesce(i.kurt, 0) AS iat_kurt
FROM base b
JOIN s z ON z.capture = b.capture AND z.src = b.src AND z.dst = b.dst AND z.v = 'size'
LEFT JOIN s i ON i.capture = b.capture AND i.src = b.src AND i.dst = b.dst AND i.v = 'iat'
