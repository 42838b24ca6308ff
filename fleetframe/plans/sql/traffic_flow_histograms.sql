-- Seven half-open bins of packet size and inter-arrival time per flow, with
-- shares and natural-log entropy.
WITH gapped AS (
  SELECT capture, src, dst, CAST(length AS DOUBLE) AS size,
         time - lag(time) OVER (PARTITION BY capture, src, dst ORDER BY time, packet_id) AS iat
  FROM packets
),
edges(v, i, lo, hi) AS (
  VALUES ('size', 0, 0, 128), ('size', 1, 128, 256), ('size', 2, 256, 512), ('size', 3, 512, 1024),
         ('size', 4, 1024, 1514), ('size', 5, 1514, 9000), ('size', 6, 9000, 1e9),
         ('iat', 0, 0, 1e-4), ('iat', 1, 1e-4, 1e-3), ('iat', 2, 1e-3, 0.01), ('iat', 3, 0.01, 0.1),
         ('iat', 4, 0.1, 1), ('iat', 5, 1, 10), ('iat', 6, 10, 1e9)
),
flows AS (SELECT DISTINCT capture, src, dst FROM gapped),
counts AS (
  SELECT f.capture, f.src, f.dst, e.v, e.i,
         (SELECT count(*) FROM gapped g
          WHERE g.capture = f.capture AND g.src = f.src AND g.dst = f.dst
            AND (CASE WHEN e.v = 'size' THEN g.size ELSE g.iat END) >= e.lo
            AND (CASE WHEN e.v = 'size' THEN g.size ELSE g.iat END) < e.hi) AS c
  FROM flows f CROSS JOIN edges e
),
shares AS (
  SELECT *, CASE WHEN sum(c) OVER w > 0 THEN c / sum(c) OVER w ELSE 0.0 END AS share
  FROM counts WINDOW w AS (PARTITION BY capture, src, dst, v)
),
ent AS (
  SELECT capture, src, dst, v, coalesce(-sum(CASE WHEN share > 0 THEN share * ln(share) END), 0.0) AS entropy
  FROM shares GROUP BY ALL
)
SELECT s.capture, s.src, s.dst,
  max(c) FILTER (WHERE v = 'size' AND i = 0) AS size_c0, max(c) FILTER (WHERE v = 'size' AND i = 1) AS size_c1,
  max(c) FILTER (WHERE v = 'size' AND i = 2) AS size_c2, max(c) FILTER (WHERE v = 'size' AND i = 3) AS size_c3,
  max(c) FILTER (WHERE v = 'size' AND i = 4) AS size_c4, max(c) FILTER (WHERE v = 'size' AND i = 5) AS size_c5,
  max(c) FILTER (WHERE v = 'size' AND i = 6) AS size_c6,
  max(share) FILTER (WHERE v = 'size' AND i = 0) AS size_share0, max(share) FILTER (WHERE v = 'size' AND i = 1) AS size_share1,
  max(share) FILTER (WHERE v = 'size' AND i = 2) AS size_share2, max(share) FILTER (WHERE v = 'size' AND i = 3) AS size_share3,
  max(share) FILTER (WHERE v = 'size' AND i = 4) AS size_share4, max(share) FILTER (WHERE v = 'size' AND i = 5) AS size_share5,
  max(share) FILTER (WHERE v = 'size' AND i = 6) AS size_share6,
  (SELECT entropy FROM ent e WHERE e.capture = s.capture AND e.src = s.src AND e.dst = s.dst AND e.v = 'size') AS size_entropy,
  max(c) FILTER (WHERE v = 'iat' AND i = 0) AS iat_c0, max(c) FILTER (WHERE v = 'iat' AND i = 1) AS iat_c1,
  max(c) FILTER (WHERE v = 'iat' AND i = 2) AS iat_c2, max(c) FILTER (WHERE v = 'iat' AND i = 3) AS iat_c3,
  max(c) FILTER (WHERE v = 'iat' AND i = 4) AS iat_c4, max(c) FILTER (WHERE v = 'iat' AND i = 5) AS iat_c5,
  max(c) FILTER (WHERE v = 'iat' AND i = 6) AS iat_c6,
  max(share) FILTER (WHERE v = 'iat' AND i = 0) AS iat_share0, max(share) FILTER (WHERE v = 'iat' AND i = 1) AS iat_share1,
  max(share) FILTER (WHERE v = 'iat' AND i = 2) AS iat_share2, max(share) FILTER (WHERE v = 'iat' AND i = 3) AS iat_share3,
  max(share) FILTER (WHERE v = 'iat' AND i = 4) AS iat_share4, max(share) FILTER (WHERE v = 'iat' AND i = 5) AS iat_share5,
  max(share) FILTER (WHERE v = 'iat' AND i = 6) AS iat_share6,
  (SELECT entropy FROM ent e WHERE e.capture = s.capture AND e.src = s.src AND e.dst = s.dst AND e.v = 'iat') AS iat_entropy
FROM shares s GROUP BY s.capture, s.src, s.dst
