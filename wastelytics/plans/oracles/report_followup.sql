WITH found AS (
  SELECT s.key_signalement, s.container_id, s.created_at,
    (SELECT arg_max(h.fill_rate, (h.measured_at, h.key_history)) FROM fill_history h
     WHERE h.container_id = s.container_id AND NOT h.is_outlier AND h.measured_at <= s.created_at) AS fill,
    (SELECT min(c.collected_at) FROM collections c
     WHERE c.container_id = s.container_id AND c.collected_at > s.created_at) AS emptied_at
  FROM signalements s WHERE s.container_id IS NOT NULL
)
SELECT key_signalement, container_id, fill AS fill_rate_at_report, fill > fill_threshold_pct AS confirmed, emptied_at,
  date_diff('microsecond', created_at, emptied_at) / 3600000000.0::DOUBLE AS hours_to_emptying
FROM found LEFT JOIN containers ON key_container = container_id
