WITH r AS (
  SELECT i.*, coalesce(i.measured_at, TIMESTAMP '2026-05-01 00:00:00') AS t
  FROM incoming_readings i JOIN containers c ON c.key_container = i.container_id AND c.is_active
  WHERE i.fill_rate IS NOT NULL AND NOT isnan(i.fill_rate) AND i.fill_rate BETWEEN 0 AND 100
    AND (i.battery_pct IS NULL OR (NOT isnan(i.battery_pct) AND i.battery_pct BETWEEN 0 AND 100))
), s AS (SELECT DISTINCT container_id, date_trunc('minute', measured_at) AS minute FROM fill_history),
k AS (
  SELECT * FROM r
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.container_id = r.container_id AND s.minute = date_trunc('minute', r.t))
  QUALIFY row_number() OVER (PARTITION BY container_id, date_trunc('minute', t) ORDER BY received_at, t, fill_rate NULLS LAST,
    device_id NULLS LAST, temperature NULLS LAST, battery_pct NULLS LAST) = 1
), kr AS (
  SELECT container_id, t AS measured_at, device_id,
         CAST(CAST(fill_rate AS VARCHAR) AS DECIMAL(5, 2)) AS fill_rate,
         CAST(CAST(temperature AS VARCHAR) AS DECIMAL(6, 2)) AS temperature,
         CAST(CAST(battery_pct AS VARCHAR) AS DECIMAL(5, 2)) AS battery_pct
  FROM k
), u AS (
  SELECT container_id, measured_at, fill_rate, false AS is_new FROM fill_history
  WHERE container_id IN (SELECT container_id FROM kr)
  UNION ALL SELECT container_id, measured_at, fill_rate, true FROM kr
), p AS (
  SELECT *, coalesce(lag(fill_rate) OVER (PARTITION BY container_id ORDER BY measured_at, is_new), 0) AS prev FROM u
)
SELECT kr.container_id, kr.measured_at, kr.device_id, kr.fill_rate, kr.temperature, kr.battery_pct,
       abs(kr.fill_rate - p.prev) > 40 AS is_outlier
FROM kr JOIN p ON p.container_id = kr.container_id AND p.measured_at = kr.measured_at AND p.is_new
