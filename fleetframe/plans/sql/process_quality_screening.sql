WITH runs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM process_runs
), readings AS (
    FROM (SELECT row_id, run_id, pass_fail, COLUMNS('sensor_.*')::DOUBLE FROM runs)
    UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS('sensor_.*')))
), filled AS (
    SELECT * FROM readings
    WHERE sensor IN (SELECT sensor FROM readings GROUP BY sensor HAVING avg((value IS NULL)::INT) < 0.1)
), complete AS (
    SELECT * FROM filled WHERE row_id NOT IN (SELECT row_id FROM filled WHERE value IS NULL)
), fences AS (
    SELECT sensor, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM complete GROUP BY sensor
), valid AS (
    SELECT row_id FROM complete JOIN fences USING (sensor)
    GROUP BY row_id
    HAVING avg((value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::INT) < 0.04
)
SELECT run_id, sensor, value, pass_fail
FROM complete
WHERE row_id IN (SELECT row_id FROM valid)
QUALIFY min(value) OVER (PARTITION BY sensor) < max(value) OVER (PARTITION BY sensor)
