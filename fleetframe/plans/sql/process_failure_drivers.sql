WITH readings AS (
    UNPIVOT (
        SELECT upper(regexp_replace(tool, '^\s+|\s+$', '', 'g')) AS tool, pass_fail, COLUMNS('sensor_.*')::DOUBLE
        FROM process_runs
    ) ON COLUMNS('sensor_.*') INTO NAME sensor VALUE reading
), stats AS (
    SELECT tool, sensor,
           count(*) FILTER (pass_fail = 1) AS failed,
           count(*) FILTER (pass_fail = -1) AS passed,
           avg(reading) FILTER (pass_fail = 1) AS mean_failed,
           avg(reading) FILTER (pass_fail = -1) AS mean_passed,
           stddev_samp(reading) AS deviation
    FROM readings
    WHERE tool <> ''
    GROUP BY tool, sensor
    HAVING min(reading) < max(reading)
), effects AS (
    SELECT *, (mean_failed - mean_passed) / deviation AS effect
    FROM stats
    WHERE failed > 0 AND passed > 0
)
SELECT tool, (row_number() OVER (PARTITION BY tool ORDER BY abs(effect) DESC, sensor))::INT AS rank,
       sensor, failed, passed, mean_failed, mean_passed, effect
FROM effects
QUALIFY rank <= 10
