WITH p AS (SELECT DISTINCT site_id, CAST(ts AS TIMESTAMP) AS ts FROM generation_hourly),
g AS (SELECT site_id, ts, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY site_id ORDER BY ts)) AS gap FROM p),
s AS (
  SELECT *, CAST(sum(CASE WHEN gap IS NULL OR gap <> 3600 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY site_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS segment_id
  FROM g)
SELECT site_id, segment_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS rows,
       CASE WHEN segment_id > 1 THEN arg_min(gap, ts) / 3600.0 END AS gap_hours
FROM s GROUP BY site_id, segment_id
