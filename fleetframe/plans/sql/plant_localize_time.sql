-- Seoul wall-clock time of each reading, localised again in Asia/Seoul.
SELECT plant_id, timezone('Asia/Seoul', Datetime) AS local, Datetime AS instant FROM plant_readings
