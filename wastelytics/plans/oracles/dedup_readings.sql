WITH r AS (
  SELECT container_id, coalesce(measured_at, TIMESTAMP '2026-05-01 00:00:00') AS measured_at, received_at, fill_rate
  FROM incoming_readings
), m AS (SELECT r.*, date_trunc('minute', measured_at) AS minute FROM r),
s AS (SELECT DISTINCT container_id, date_trunc('minute', measured_at) AS minute FROM fill_history)
SELECT container_id, minute, measured_at, received_at, fill_rate FROM m
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.container_id = m.container_id AND s.minute = m.minute)
QUALIFY row_number() OVER (PARTITION BY container_id, minute ORDER BY received_at, measured_at, fill_rate NULLS LAST) = 1
