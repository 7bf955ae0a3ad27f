WITH r AS (
  SELECT h.key_history, h.container_id, h.measured_at, h.fill_rate FROM fill_history h
  WHERE NOT h.is_outlier
  QUALIFY row_number() OVER (PARTITION BY h.container_id, h.measured_at ORDER BY h.key_history) = 1
)
SELECT r.key_history, r.container_id, r.measured_at, r.fill_rate, c.capacity_liters, c.type_id, c.zone_id
FROM r JOIN containers c ON c.key_container = r.container_id AND c.is_active
