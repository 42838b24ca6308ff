-- Most frequent step between consecutive distinct reading times per plant.
WITH pts AS (SELECT DISTINCT plant_id, Datetime FROM plant_readings),
steps AS (
  SELECT plant_id, epoch(Datetime) - epoch(lag(Datetime) OVER (PARTITION BY plant_id ORDER BY Datetime)) AS step
  FROM pts
),
counts AS (SELECT plant_id, CAST(step AS BIGINT) AS step, count(*) AS c FROM steps WHERE step IS NOT NULL GROUP BY ALL),
best AS (
  SELECT plant_id, arg_min(step, (-c, step)) AS cadence_s, sum(c) AS steps FROM counts GROUP BY plant_id
)
SELECT p.plant_id, b.cadence_s, 86400.0 / b.cadence_s AS per_day, coalesce(b.steps, 0)::BIGINT AS steps
FROM (SELECT DISTINCT plant_id FROM pts) p LEFT JOIN best b USING (plant_id)
