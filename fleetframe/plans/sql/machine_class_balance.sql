SELECT machine_failure, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       sum(twf) AS twf, sum(hdf) AS hdf, sum(pwf) AS pwf, sum(osf) AS osf, sum(rnf) AS rnf
FROM machine_status
GROUP BY machine_failure
