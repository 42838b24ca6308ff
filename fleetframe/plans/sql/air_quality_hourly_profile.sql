-- Mean CO per station and hour of day as a 24-column matrix.
WITH typed AS (
  SELECT station_id,
    CAST(try_strptime(trim(obs_date) || ' ' || trim(obs_time), '%d/%m/%Y %H.%M.%S') AS TIMESTAMP) AS ts,
    CASE WHEN TRY_CAST(replace(trim(co_gt), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(co_gt), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(co_gt), ',', '.') AS DOUBLE) END AS co_gt,
    CASE WHEN TRY_CAST(replace(trim(pt08_s1_co), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(pt08_s1_co), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(pt08_s1_co), ',', '.') AS DOUBLE) END AS pt08_s1_co,
    CASE WHEN TRY_CAST(replace(trim(nmhc_gt), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(nmhc_gt), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(nmhc_gt), ',', '.') AS DOUBLE) END AS nmhc_gt,
    CASE WHEN TRY_CAST(replace(trim(c6h6_gt), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(c6h6_gt), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(c6h6_gt), ',', '.') AS DOUBLE) END AS c6h6_gt,
    CASE WHEN TRY_CAST(replace(trim(pt08_s2_nmhc), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(pt08_s2_nmhc), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(pt08_s2_nmhc), ',', '.') AS DOUBLE) END AS pt08_s2_nmhc,
    CASE WHEN TRY_CAST(replace(trim(nox_gt), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(nox_gt), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(nox_gt), ',', '.') AS DOUBLE) END AS nox_gt,
    CASE WHEN TRY_CAST(replace(trim(pt08_s3_nox), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(pt08_s3_nox), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(pt08_s3_nox), ',', '.') AS DOUBLE) END AS pt08_s3_nox,
    CASE WHEN TRY_CAST(replace(trim(no2_gt), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(no2_gt), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(no2_gt), ',', '.') AS DOUBLE) END AS no2_gt,
    CASE WHEN TRY_CAST(replace(trim(pt08_s4_no2), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(pt08_s4_no2), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(pt08_s4_no2), ',', '.') AS DOUBLE) END AS pt08_s4_no2,
    CASE WHEN TRY_CAST(replace(trim(pt08_s5_o3), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(pt08_s5_o3), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(pt08_s5_o3), ',', '.') AS DOUBLE) END AS pt08_s5_o3,
    CASE WHEN TRY_CAST(replace(trim(temperature), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(temperature), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(temperature), ',', '.') AS DOUBLE) END AS temperature,
    CASE WHEN TRY_CAST(replace(trim(rel_humidity), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(rel_humidity), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(rel_humidity), ',', '.') AS DOUBLE) END AS rel_humidity,
    CASE WHEN TRY_CAST(replace(trim(abs_humidity), ',', '.') AS DOUBLE) = -200 OR isnan(TRY_CAST(replace(trim(abs_humidity), ',', '.') AS DOUBLE)) THEN NULL ELSE TRY_CAST(replace(trim(abs_humidity), ',', '.') AS DOUBLE) END AS abs_humidity
  FROM air_quality
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY (co_gt IS NULL)::INT + (pt08_s1_co IS NULL)::INT + (nmhc_gt IS NULL)::INT + (c6h6_gt IS NULL)::INT + (pt08_s2_nmhc IS NULL)::INT + (nox_gt IS NULL)::INT + (pt08_s3_nox IS NULL)::INT + (no2_gt IS NULL)::INT + (pt08_s4_no2 IS NULL)::INT + (pt08_s5_o3 IS NULL)::INT + (temperature IS NULL)::INT + (rel_humidity IS NULL)::INT + (abs_humidity IS NULL)::INT, co_gt ASC NULLS LAST, pt08_s1_co ASC NULLS LAST, nmhc_gt ASC NULLS LAST, c6h6_gt ASC NULLS LAST, pt08_s2_nmhc ASC NULLS LAST, nox_gt ASC NULLS LAST, pt08_s3_nox ASC NULLS LAST, no2_gt ASC NULLS LAST, pt08_s4_no2 ASC NULLS LAST, pt08_s5_o3 ASC NULLS LAST, temperature ASC NULLS LAST, rel_humidity ASC NULLS LAST, abs_humidity ASC NULLS LAST) AS rn
  FROM typed WHERE ts IS NOT NULL
),
ingest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT station_id,
  avg(co_gt) FILTER (WHERE hour(ts) = 0) AS h00,
  avg(co_gt) FILTER (WHERE hour(ts) = 1) AS h01,
  avg(co_gt) FILTER (WHERE hour(ts) = 2) AS h02,
  avg(co_gt) FILTER (WHERE hour(ts) = 3) AS h03,
  avg(co_gt) FILTER (WHERE hour(ts) = 4) AS h04,
  avg(co_gt) FILTER (WHERE hour(ts) = 5) AS h05,
  avg(co_gt) FILTER (WHERE hour(ts) = 6) AS h06,
  avg(co_gt) FILTER (WHERE hour(ts) = 7) AS h07,
  avg(co_gt) FILTER (WHERE hour(ts) = 8) AS h08,
  avg(co_gt) FILTER (WHERE hour(ts) = 9) AS h09,
  avg(co_gt) FILTER (WHERE hour(ts) = 10) AS h10,
  avg(co_gt) FILTER (WHERE hour(ts) = 11) AS h11,
  avg(co_gt) FILTER (WHERE hour(ts) = 12) AS h12,
  avg(co_gt) FILTER (WHERE hour(ts) = 13) AS h13,
  avg(co_gt) FILTER (WHERE hour(ts) = 14) AS h14,
  avg(co_gt) FILTER (WHERE hour(ts) = 15) AS h15,
  avg(co_gt) FILTER (WHERE hour(ts) = 16) AS h16,
  avg(co_gt) FILTER (WHERE hour(ts) = 17) AS h17,
  avg(co_gt) FILTER (WHERE hour(ts) = 18) AS h18,
  avg(co_gt) FILTER (WHERE hour(ts) = 19) AS h19,
  avg(co_gt) FILTER (WHERE hour(ts) = 20) AS h20,
  avg(co_gt) FILTER (WHERE hour(ts) = 21) AS h21,
  avg(co_gt) FILTER (WHERE hour(ts) = 22) AS h22,
  avg(co_gt) FILTER (WHERE hour(ts) = 23) AS h23
FROM ingest GROUP BY station_id
