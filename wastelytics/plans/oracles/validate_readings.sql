SELECT r.container_id, coalesce(r.measured_at, TIMESTAMP '2026-05-01 00:00:00') AS measured_at, r.received_at, r.fill_rate, r.battery_pct,
  CASE WHEN r.fill_rate IS NULL THEN 'missing_fill'
       WHEN isnan(r.fill_rate) OR r.fill_rate < 0 OR r.fill_rate > 100 THEN 'fill_range'
       WHEN r.battery_pct IS NOT NULL AND (isnan(r.battery_pct) OR r.battery_pct < 0 OR r.battery_pct > 100) THEN 'battery_range'
       WHEN c.key_container IS NULL THEN 'unknown_container'
       WHEN NOT c.is_active THEN 'inactive_container' END AS reject_reason
FROM incoming_readings r LEFT JOIN containers c ON c.key_container = r.container_id
