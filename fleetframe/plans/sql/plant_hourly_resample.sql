-- Hourly means per plant on a full UTC grid from its first to last hour.
WITH r AS (SELECT DISTINCT * FROM plant_readings),
b AS (
  SELECT plant_id, date_trunc('hour', Datetime) AS hour, count(*) AS rows,
         avg(DHI) AS DHI, avg(DNI) AS DNI, avg(Temperature) AS Temperature,
         avg(Module_Temperature) AS Module_Temperature, avg(WS) AS WS, avg(RH) AS RH, avg(Target) AS Target
  FROM r GROUP BY ALL
),
g AS (
  SELECT plant_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM b GROUP BY plant_id
)
SELECT g.plant_id, g.hour, coalesce(b.rows, 0) AS rows, b.DHI, b.DNI, b.Temperature, b.Module_Temperature,
       b.WS, b.RH, b.Target
FROM g LEFT JOIN b USING (plant_id, hour)
