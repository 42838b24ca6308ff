-- Rates, variation, spread and burstiness per flow of at least 3 packets.
WITH gapped AS (
  SELECT capture, src, dst, CAST(length AS DOUBLE) AS size,
         time - lag(time) OVER (PARTITION BY capture, src, dst ORDER BY time, packet_id) AS iat
  FROM packets
),
st AS (
  SELECT capture, src, dst, count(*) AS packets, sum(size) AS bytes, coalesce(sum(iat), 0) AS duration,
         avg(size) AS size_mean, coalesce(stddev_samp(size), 0) AS size_std, min(size) AS size_min,
         max(size) AS size_max, quantile_cont(size, 0.25) AS size_p25, quantile_cont(size, 0.75) AS size_p75,
         coalesce(avg(iat), 0) AS iat_mean, coalesce(stddev_samp(iat), 0) AS iat_std
  FROM gapped GROUP BY ALL HAVING count(*) >= 3
),
r AS (
  SELECT capture, src, dst, duration,
    packets / (duration + 1e-6) AS pkt_rate, bytes / (duration + 1e-6) AS byte_rate,
    size_std / (size_mean + 1e-6) AS size_cv, iat_std / (iat_mean + 1e-6) AS iat_cv,
    size_max - size_min AS size_range, size_p75 - size_p25 AS size_iqr,
    size_mean / (size_max + 1e-6) AS size_mean_max,
    (iat_std - iat_mean) / (iat_std + iat_mean + 1e-6) AS burstiness
  FROM st
)
SELECT *, ln(1 + greatest(0, byte_rate)) AS log_byte_rate, sqrt(greatest(0, pkt_rate) + 1) AS sqrt_pkt_rate FROM r
