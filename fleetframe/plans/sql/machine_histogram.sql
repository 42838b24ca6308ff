WITH v AS (
  UNPIVOT (SELECT machine_failure AS label, CAST(air_temperature AS DOUBLE) AS air_temperature, CAST(process_temperature AS DOUBLE) AS process_temperature, CAST(rotational_speed AS DOUBLE) AS rotational_speed, CAST(torque AS DOUBLE) AS torque, CAST(tool_wear AS DOUBLE) AS tool_wear FROM machine_status)
  ON air_temperature, process_temperature, rotational_speed, torque, tool_wear INTO NAME measurement VALUE x),
b AS (SELECT measurement, min(x) AS lo, max(x) AS hi FROM v GROUP BY measurement),
labels AS (SELECT DISTINCT machine_failure AS label FROM machine_status),
raw AS (
  SELECT v.measurement, v.label, v.x, b.lo, (b.hi - b.lo) / 20 AS w,
         CASE WHEN b.hi > b.lo THEN floor((v.x - b.lo) / ((b.hi - b.lo) / 20)) END AS rb
  FROM v JOIN b USING (measurement)),
binned AS (
  SELECT measurement, label,
         CASE WHEN w = 0 THEN 0 ELSE least(greatest(
           CASE WHEN x < lo + rb * w THEN rb - 1 WHEN x >= lo + (rb + 1) * w THEN rb + 1 ELSE rb END, 0), 19) END AS bin
  FROM raw),
counts AS (SELECT measurement, label, bin, count(*) AS count FROM binned GROUP BY ALL),
tot AS (SELECT measurement, label, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT b.measurement, l.label, g.bin, b.lo, b.hi FROM b, labels l, (SELECT unnest(range(20)) AS bin) g)
SELECT grid.measurement, CAST(grid.label AS INTEGER) AS label, CAST(grid.bin AS INTEGER) AS bin,
       lo + grid.bin * ((hi - lo) / 20) AS lower,
       CASE WHEN grid.bin = 19 THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / 20) END AS upper,
       coalesce(count, 0) AS count,
       CASE WHEN (hi - lo) / 20 > 0 THEN coalesce(count, 0) / (n * ((hi - lo) / 20)) END AS density
FROM grid LEFT JOIN counts USING (measurement, label, bin) LEFT JOIN tot USING (measurement, label)
