-- Box-plot numbers of every sensor column over its non-null values.
WITH long AS (
  UNPIVOT (SELECT COLUMNS('^sensor_')::DOUBLE FROM process_runs) ON COLUMNS(*) INTO NAME "column" VALUE value
),
cols AS (
  SELECT column_name AS "column" FROM (DESCRIBE process_runs) WHERE column_name LIKE 'sensor_%'
),
q AS (
  SELECT "column", count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long WHERE value IS NOT NULL GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
w AS (
  SELECT l."column", min(value) FILTER (WHERE value >= lower AND value <= upper) AS lo_whisker,
         max(value) FILTER (WHERE value >= lower AND value <= upper) AS hi_whisker,
         count(*) FILTER (WHERE value < lower OR value > upper) AS outliers
  FROM long l JOIN f USING ("column") WHERE value IS NOT NULL GROUP BY ALL
)
SELECT c."column", coalesce(f.n, 0) AS n, f.q1, f.median, f.q3, w.lo_whisker, w.hi_whisker,
       coalesce(w.outliers, 0) AS outliers
FROM cols c LEFT JOIN f USING ("column") LEFT JOIN w USING ("column")
