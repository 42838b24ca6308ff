WITH v AS (SELECT machine_failure AS label, torque AS x FROM machine_status WHERE torque IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
s AS (SELECT label, count(*) AS n, stddev_samp(x) AS sd FROM v GROUP BY label),
g AS (SELECT unnest(range(200)) AS point),
k AS (
  SELECT s.label, g.point, r.lo + g.point * ((r.hi - r.lo) / 199) AS t, v.x, s.n, s.sd,
         s.sd * pow(CAST(s.n AS DOUBLE), -0.2) AS h
  FROM s JOIN v USING (label) CROSS JOIN g CROSS JOIN r)
SELECT CAST(label AS INTEGER) AS label, CAST(point AS INTEGER) AS point, t AS torque,
       avg(CASE WHEN n >= 2 AND sd > 0 THEN exp(-pow((t - x) / h, 2) / 2) / (h * sqrt(2 * pi())) END) AS density
FROM k GROUP BY label, point, t
