-- One mean reading per board, temperature and drive level.
WITH long AS (
  SELECT board_id, temperature, level, avg(p) AS optical_power, CAST(count(*) AS INTEGER) AS n
  FROM (
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 10 AS level, level_10 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 20 AS level, level_20 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 30 AS level, level_30 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 40 AS level, level_40 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 50 AS level, level_50 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 60 AS level, level_60 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 70 AS level, level_70 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 80 AS level, level_80 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 90 AS level, level_90 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 100 AS level, level_100 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 110 AS level, level_110 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 120 AS level, level_120 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 130 AS level, level_130 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 140 AS level, level_140 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 150 AS level, level_150 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 160 AS level, level_160 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 170 AS level, level_170 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 180 AS level, level_180 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 190 AS level, level_190 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 200 AS level, level_200 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 210 AS level, level_210 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 220 AS level, level_220 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 230 AS level, level_230 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 240 AS level, level_240 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 250 AS level, level_250 AS p FROM led_calibration
  UNION ALL
  SELECT board_id, CAST(temperature AS DOUBLE) AS temperature, 255 AS level, level_255 AS p FROM led_calibration
  ) WHERE p IS NOT NULL GROUP BY ALL
)
SELECT * FROM long
