-- Target at the same clock time 1 to 5 days earlier per plant, with means.
WITH r AS (SELECT DISTINCT * FROM plant_readings),
h AS (SELECT plant_id, date_trunc('hour', Datetime) AS hour, avg(Target) AS Target FROM r GROUP BY ALL),
j AS (
  SELECT h.plant_id, h.hour,
    (SELECT Target FROM h p WHERE p.plant_id = h.plant_id AND p.hour = h.hour - INTERVAL 1 DAY) AS target_1,
    (SELECT Target FROM h p WHERE p.plant_id = h.plant_id AND p.hour = h.hour - INTERVAL 2 DAY) AS target_2,
    (SELECT Target FROM h p WHERE p.plant_id = h.plant_id AND p.hour = h.hour - INTERVAL 3 DAY) AS target_3,
    (SELECT Target FROM h p WHERE p.plant_id = h.plant_id AND p.hour = h.hour - INTERVAL 4 DAY) AS target_4,
    (SELECT Target FROM h p WHERE p.plant_id = h.plant_id AND p.hour = h.hour - INTERVAL 5 DAY) AS target_5
  FROM h
)
SELECT *,
  (SELECT avg(v) FROM (VALUES (target_1), (target_2), (target_3)) t(v)) AS mean_3,
  (SELECT avg(v) FROM (VALUES (target_1), (target_2), (target_3), (target_4), (target_5)) t(v)) AS mean_5
FROM j
