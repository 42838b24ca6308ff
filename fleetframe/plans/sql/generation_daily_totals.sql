WITH raw AS (
  SELECT site_id, trim(region) AS region, CAST(ts AS TIMESTAMP) AS ts, leap_year, capacity_mw, generation_mwh, temperature, humidity, wind_speed, cloud_10, cloud_3, sunshine_hr, extraterrestrial, irradiance,
         (capacity_mw IS NULL)::INT + (generation_mwh IS NULL)::INT + (temperature IS NULL)::INT + (humidity IS NULL)::INT + (wind_speed IS NULL)::INT + (cloud_10 IS NULL)::INT + (cloud_3 IS NULL)::INT + (sunshine_hr IS NULL)::INT + (extraterrestrial IS NULL)::INT + (irradiance IS NULL)::INT AS _nn
  FROM generation_hourly),
dedup AS (
  SELECT * EXCLUDE (_nn) FROM raw
  QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY _nn, generation_mwh DESC NULLS LAST, capacity_mw ASC NULLS LAST, generation_mwh ASC NULLS LAST, temperature ASC NULLS LAST, humidity ASC NULLS LAST, wind_speed ASC NULLS LAST, cloud_10 ASC NULLS LAST, cloud_3 ASC NULLS LAST, sunshine_hr ASC NULLS LAST, extraterrestrial ASC NULLS LAST, irradiance ASC NULLS LAST, region ASC NULLS LAST, leap_year ASC NULLS LAST) = 1),
daily AS (
  SELECT site_id, CAST(ts AS DATE) AS day, CAST(count(*) AS INTEGER) AS hours,
         avg(generation_mwh) * 24 AS generation, avg(temperature) AS temperature
  FROM dedup GROUP BY 1, 2),
grid AS (
  SELECT site_id, CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY site_id)
SELECT grid.site_id, grid.day, coalesce(daily.hours, 0) AS hours, daily.generation, daily.temperature
FROM grid LEFT JOIN daily USING (site_id, day)
