WITH c AS (SELECT machine_failure AS label, count(*) AS count FROM machine_status GROUP BY 1)
SELECT CAST(label AS INTEGER) AS label, count,
       CASE WHEN label = 1 THEN (sum(count) OVER () - count) / count ELSE 1.0 END AS ratio_weight,
       1.0 / count AS inverse,
       sum(count) OVER () / (count(*) OVER () * count) AS balanced
FROM c
