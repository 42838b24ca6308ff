WITH c AS (
  SELECT count(*) AS _rows, count(*) - count(site_id) AS site_id, count(*) - count(region) AS region, count(*) - count(ts) AS ts, count(*) - count(leap_year) AS leap_year, count(*) - count(capacity_mw) AS capacity_mw, count(*) - count(generation_mwh) AS generation_mwh, count(*) - count(temperature) AS temperature, count(*) - count(humidity) AS humidity, count(*) - count(wind_speed) AS wind_speed, count(*) - count(cloud_10) AS cloud_10, count(*) - count(cloud_3) AS cloud_3, count(*) - count(sunshine_hr) AS sunshine_hr, count(*) - count(extraterrestrial) AS extraterrestrial, count(*) - count(irradiance) AS irradiance FROM generation_hourly),
u AS (UNPIVOT c ON site_id, region, ts, leap_year, capacity_mw, generation_mwh, temperature, humidity, wind_speed, cloud_10, cloud_3, sunshine_hr, extraterrestrial, irradiance INTO NAME "column" VALUE nulls)
SELECT "column", nulls, nulls / _rows AS ratio, CAST(dense_rank() OVER (ORDER BY nulls / _rows DESC) AS INTEGER) AS rank
FROM u
