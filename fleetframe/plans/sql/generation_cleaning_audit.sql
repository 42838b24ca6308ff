WITH raw AS (
  SELECT site_id, trim(region) AS region, CAST(ts AS TIMESTAMP) AS ts, leap_year, capacity_mw, generation_mwh, temperature, humidity, wind_speed, cloud_10, cloud_3, sunshine_hr, extraterrestrial, irradiance,
         (capacity_mw IS NULL)::INT + (generation_mwh IS NULL)::INT + (temperature IS NULL)::INT + (humidity IS NULL)::INT + (wind_speed IS NULL)::INT + (cloud_10 IS NULL)::INT + (cloud_3 IS NULL)::INT + (sunshine_hr IS NULL)::INT + (extraterrestrial IS NULL)::INT + (irradiance IS NULL)::INT AS _nn
  FROM generation_hourly),
dedup AS (
  SELECT * EXCLUDE (_nn) FROM raw
  QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY _nn, generation_mwh DESC NULLS LAST, capacity_mw ASC NULLS LAST, generation_mwh ASC NULLS LAST, temperature ASC NULLS LAST, humidity ASC NULLS LAST, wind_speed ASC NULLS LAST, cloud_10 ASC NULLS LAST, cloud_3 ASC NULLS LAST, sunshine_hr ASC NULLS LAST, extraterrestrial ASC NULLS LAST, irradiance ASC NULLS LAST, region ASC NULLS LAST, leap_year ASC NULLS LAST) = 1),
nf AS (
  SELECT * REPLACE (CASE WHEN extraterrestrial = 0 AND irradiance IS NULL THEN 0.0 ELSE irradiance END AS irradiance, CASE WHEN extraterrestrial = 0 AND sunshine_hr IS NULL THEN 0.0 ELSE sunshine_hr END AS sunshine_hr),
  coalesce((extraterrestrial = 0 AND irradiance IS NULL)::INT, 0) + coalesce((extraterrestrial = 0 AND sunshine_hr IS NULL)::INT, 0) AS _night_cells
  FROM dedup),
c_pos AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS _pos FROM nf),
c_win AS (
  SELECT *, last_value(temperature IGNORE NULLS) OVER wf AS temperature__pv, last_value(CASE WHEN temperature IS NOT NULL THEN _pos END IGNORE NULLS) OVER wf AS temperature__pp, first_value(temperature IGNORE NULLS) OVER wb AS temperature__nv, first_value(CASE WHEN temperature IS NOT NULL THEN _pos END IGNORE NULLS) OVER wb AS temperature__np, last_value(humidity IGNORE NULLS) OVER wf AS humidity__pv, last_value(CASE WHEN humidity IS NOT NULL THEN _pos END IGNORE NULLS) OVER wf AS humidity__pp, first_value(humidity IGNORE NULLS) OVER wb AS humidity__nv, first_value(CASE WHEN humidity IS NOT NULL THEN _pos END IGNORE NULLS) OVER wb AS humidity__np, last_value(wind_speed IGNORE NULLS) OVER wf AS wind_speed__pv, last_value(CASE WHEN wind_speed IS NOT NULL THEN _pos END IGNORE NULLS) OVER wf AS wind_speed__pp, first_value(wind_speed IGNORE NULLS) OVER wb AS wind_speed__nv, first_value(CASE WHEN wind_speed IS NOT NULL THEN _pos END IGNORE NULLS) OVER wb AS wind_speed__np, last_value(cloud_10 IGNORE NULLS) OVER wf AS cloud_10__pv, last_value(CASE WHEN cloud_10 IS NOT NULL THEN _pos END IGNORE NULLS) OVER wf AS cloud_10__pp, first_value(cloud_10 IGNORE NULLS) OVER wb AS cloud_10__nv, first_value(CASE WHEN cloud_10 IS NOT NULL THEN _pos END IGNORE NULLS) OVER wb AS cloud_10__np, last_value(cloud_3 IGNORE NULLS) OVER wf AS cloud_3__pv, last_value(CASE WHEN cloud_3 IS NOT NULL THEN _pos END IGNORE NULLS) OVER wf AS cloud_3__pp, first_value(cloud_3 IGNORE NULLS) OVER wb AS cloud_3__nv, first_value(CASE WHEN cloud_3 IS NOT NULL THEN _pos END IGNORE NULLS) OVER wb AS cloud_3__np, last_value(sunshine_hr IGNORE NULLS) OVER wf AS sunshine_hr__pv, last_value(CASE WHEN sunshine_hr IS NOT NULL THEN _pos END IGNORE NULLS) OVER wf AS sunshine_hr__pp, first_value(sunshine_hr IGNORE NULLS) OVER wb AS sunshine_hr__nv, first_value(CASE WHEN sunshine_hr IS NOT NULL THEN _pos END IGNORE NULLS) OVER wb AS sunshine_hr__np, last_value(irradiance IGNORE NULLS) OVER wf AS irradiance__pv, last_value(CASE WHEN irradiance IS NOT NULL THEN _pos END IGNORE NULLS) OVER wf AS irradiance__pp, first_value(irradiance IGNORE NULLS) OVER wb AS irradiance__nv, first_value(CASE WHEN irradiance IS NOT NULL THEN _pos END IGNORE NULLS) OVER wb AS irradiance__np, last_value(generation_mwh IGNORE NULLS) OVER wf AS generation_mwh__pv, last_value(CASE WHEN generation_mwh IS NOT NULL THEN _pos END IGNORE NULLS) OVER wf AS generation_mwh__pp, first_value(generation_mwh IGNORE NULLS) OVER wb AS generation_mwh__nv, first_value(CASE WHEN generation_mwh IS NOT NULL THEN _pos END IGNORE NULLS) OVER wb AS generation_mwh__np
  FROM c_pos
  WINDOW wf AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
c_fill AS (
  SELECT * EXCLUDE (temperature__pv, temperature__pp, temperature__nv, temperature__np, humidity__pv, humidity__pp, humidity__nv, humidity__np, wind_speed__pv, wind_speed__pp, wind_speed__nv, wind_speed__np, cloud_10__pv, cloud_10__pp, cloud_10__nv, cloud_10__np, cloud_3__pv, cloud_3__pp, cloud_3__nv, cloud_3__np, sunshine_hr__pv, sunshine_hr__pp, sunshine_hr__nv, sunshine_hr__np, irradiance__pv, irradiance__pp, irradiance__nv, irradiance__np, generation_mwh__pv, generation_mwh__pp, generation_mwh__nv, generation_mwh__np, _pos) REPLACE (CASE WHEN (temperature IS NULL AND temperature__pp IS NOT NULL AND temperature__np IS NOT NULL AND temperature__np - temperature__pp - 1 <= 6) THEN temperature__pv + (temperature__nv - temperature__pv) * (_pos - temperature__pp) / (temperature__np - temperature__pp) ELSE temperature END AS temperature, CASE WHEN (humidity IS NULL AND humidity__pp IS NOT NULL AND humidity__np IS NOT NULL AND humidity__np - humidity__pp - 1 <= 6) THEN humidity__pv + (humidity__nv - humidity__pv) * (_pos - humidity__pp) / (humidity__np - humidity__pp) ELSE humidity END AS humidity, CASE WHEN (wind_speed IS NULL AND wind_speed__pp IS NOT NULL AND wind_speed__np IS NOT NULL AND wind_speed__np - wind_speed__pp - 1 <= 6) THEN wind_speed__pv + (wind_speed__nv - wind_speed__pv) * (_pos - wind_speed__pp) / (wind_speed__np - wind_speed__pp) ELSE wind_speed END AS wind_speed, CASE WHEN (cloud_10 IS NULL AND cloud_10__pp IS NOT NULL AND cloud_10__np IS NOT NULL AND cloud_10__np - cloud_10__pp - 1 <= 3) THEN cloud_10__pv + (cloud_10__nv - cloud_10__pv) * (_pos - cloud_10__pp) / (cloud_10__np - cloud_10__pp) ELSE cloud_10 END AS cloud_10, CASE WHEN (cloud_3 IS NULL AND cloud_3__pp IS NOT NULL AND cloud_3__np IS NOT NULL AND cloud_3__np - cloud_3__pp - 1 <= 3) THEN cloud_3__pv + (cloud_3__nv - cloud_3__pv) * (_pos - cloud_3__pp) / (cloud_3__np - cloud_3__pp) ELSE cloud_3 END AS cloud_3, CASE WHEN (sunshine_hr IS NULL AND sunshine_hr__pp IS NOT NULL AND sunshine_hr__np IS NOT NULL AND sunshine_hr__np - sunshine_hr__pp - 1 <= 2) THEN sunshine_hr__pv + (sunshine_hr__nv - sunshine_hr__pv) * (_pos - sunshine_hr__pp) / (sunshine_hr__np - sunshine_hr__pp) ELSE sunshine_hr END AS sunshine_hr, CASE WHEN (irradiance IS NULL AND irradiance__pp IS NOT NULL AND irradiance__np IS NOT NULL AND irradiance__np - irradiance__pp - 1 <= 2) THEN irradiance__pv + (irradiance__nv - irradiance__pv) * (_pos - irradiance__pp) / (irradiance__np - irradiance__pp) ELSE irradiance END AS irradiance, CASE WHEN (generation_mwh IS NULL AND generation_mwh__pp IS NOT NULL AND generation_mwh__np IS NOT NULL AND generation_mwh__np - generation_mwh__pp - 1 <= 2) THEN generation_mwh__pv + (generation_mwh__nv - generation_mwh__pv) * (_pos - generation_mwh__pp) / (generation_mwh__np - generation_mwh__pp) ELSE generation_mwh END AS generation_mwh), (temperature IS NULL AND temperature__pp IS NOT NULL AND temperature__np IS NOT NULL AND temperature__np - temperature__pp - 1 <= 6)::INT + (humidity IS NULL AND humidity__pp IS NOT NULL AND humidity__np IS NOT NULL AND humidity__np - humidity__pp - 1 <= 6)::INT + (wind_speed IS NULL AND wind_speed__pp IS NOT NULL AND wind_speed__np IS NOT NULL AND wind_speed__np - wind_speed__pp - 1 <= 6)::INT + (cloud_10 IS NULL AND cloud_10__pp IS NOT NULL AND cloud_10__np IS NOT NULL AND cloud_10__np - cloud_10__pp - 1 <= 3)::INT + (cloud_3 IS NULL AND cloud_3__pp IS NOT NULL AND cloud_3__np IS NOT NULL AND cloud_3__np - cloud_3__pp - 1 <= 3)::INT + (sunshine_hr IS NULL AND sunshine_hr__pp IS NOT NULL AND sunshine_hr__np IS NOT NULL AND sunshine_hr__np - sunshine_hr__pp - 1 <= 2)::INT + (irradiance IS NULL AND irradiance__pp IS NOT NULL AND irradiance__np IS NOT NULL AND irradiance__np - irradiance__pp - 1 <= 2)::INT + (generation_mwh IS NULL AND generation_mwh__pp IS NOT NULL AND generation_mwh__np IS NOT NULL AND generation_mwh__np - generation_mwh__pp - 1 <= 2)::INT AS _n_filled
  FROM c_win),
chk AS (
  SELECT *, (capacity_mw IS NOT NULL AND generation_mwh IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND cloud_10 IS NOT NULL AND cloud_3 IS NOT NULL AND sunshine_hr IS NOT NULL AND extraterrestrial IS NOT NULL AND irradiance IS NOT NULL) AS _complete, coalesce((capacity_mw IS NOT NULL AND generation_mwh IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL AND cloud_10 IS NOT NULL AND cloud_3 IS NOT NULL AND sunshine_hr IS NOT NULL AND extraterrestrial IS NOT NULL AND irradiance IS NOT NULL) AND (capacity_mw > 0 AND temperature BETWEEN -30 AND 50 AND humidity BETWEEN 0 AND 100 AND cloud_10 BETWEEN 0 AND 10 AND cloud_3 BETWEEN 0 AND 3 AND sunshine_hr BETWEEN 0 AND 1 AND generation_mwh >= 0 AND wind_speed >= 0 AND extraterrestrial >= 0 AND irradiance >= 0), false) AS _valid FROM c_fill),
fix AS (
  SELECT * REPLACE (CASE WHEN _complete AND _valid AND irradiance = 0 AND extraterrestrial = 0 THEN 0.0 ELSE generation_mwh END AS generation_mwh),
         coalesce(_complete AND _valid AND irradiance = 0 AND extraterrestrial = 0 AND generation_mwh <> 0, false) AS _night_fix
  FROM chk),
tag AS (
  SELECT *, CASE WHEN NOT _complete THEN 4 WHEN NOT _valid THEN 5 WHEN NOT (generation_mwh <= capacity_mw) THEN 7 END AS _step0
  FROM fix),
tagged AS (
  SELECT *, CASE WHEN _step0 IS NULL AND sum(CASE WHEN _step0 IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY site_id, CAST(ts AS DATE)) <> 24
                 THEN 8 ELSE _step0 END AS _step
  FROM tag),
s AS (
  SELECT (SELECT count(*) FROM generation_hourly) AS raw_rows, count(*) AS dedup,
         sum(_night_cells) AS night, sum(_n_filled) AS interp,
         count(*) FILTER (WHERE _step = 4) AS d4, count(*) FILTER (WHERE _step = 5) AS d5,
         count(*) FILTER (WHERE _step = 7) AS d7, count(*) FILTER (WHERE _step = 8) AS d8,
         count(*) FILTER (WHERE _night_fix) AS fix
  FROM tagged)
SELECT * FROM (
  SELECT 1 AS step_no, 'uniqueness' AS step, raw_rows - dedup AS affected, dedup AS rows_after FROM s UNION ALL
  SELECT 2, 'night_fill', night, dedup FROM s UNION ALL
  SELECT 3, 'interpolation', interp, dedup FROM s UNION ALL
  SELECT 4, 'completeness', d4, dedup - d4 FROM s UNION ALL
  SELECT 5, 'validity', d5, dedup - d4 - d5 FROM s UNION ALL
  SELECT 6, 'night_correction', fix, dedup - d4 - d5 FROM s UNION ALL
  SELECT 7, 'consistency', d7, dedup - d4 - d5 - d7 FROM s UNION ALL
  SELECT 8, 'complete_days', d8, dedup - d4 - d5 - d7 - d8 FROM s)
