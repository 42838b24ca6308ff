WITH p AS (
  SELECT TIMESTAMP '2024-01-01 00:00:00' + to_minutes(udi % 10000000) AS ts, product_id, type, field, value
  FROM (UNPIVOT (SELECT udi, product_id, type, CAST(air_temperature AS DOUBLE) AS air_temperature, CAST(process_temperature AS DOUBLE) AS process_temperature, CAST(rotational_speed AS DOUBLE) AS rotational_speed, CAST(torque AS DOUBLE) AS torque, CAST(tool_wear AS DOUBLE) AS tool_wear, CAST(machine_failure AS DOUBLE) AS machine_failure, CAST(twf AS DOUBLE) AS twf, CAST(hdf AS DOUBLE) AS hdf, CAST(pwf AS DOUBLE) AS pwf, CAST(osf AS DOUBLE) AS osf, CAST(rnf AS DOUBLE) AS rnf FROM machine_status) ON air_temperature, process_temperature, rotational_speed, torque, tool_wear, machine_failure, twf, hdf, pwf, osf, rnf INTO NAME field VALUE value))
SELECT ts, product_id, type,
       max(value) FILTER (WHERE field = 'torque') AS torque,
       max(value) FILTER (WHERE field = 'tool_wear') AS tool_wear,
       max(value) FILTER (WHERE field = 'machine_failure') AS machine_failure
FROM p
WHERE ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-01-31 00:00:00'
  AND field IN ('torque', 'tool_wear', 'machine_failure')
GROUP BY ts, product_id, type
