WITH t(check_name, o, th) AS (VALUES
  ('orphan_readings', (SELECT count(*) FROM fill_history h WHERE NOT EXISTS (SELECT 1 FROM containers c WHERE c.key_container = h.container_id)), 0),
  ('active_without_zone', (SELECT count(*) FROM containers c WHERE c.is_active AND (c.zone_id IS NULL OR c.zone_id NOT IN (SELECT key_zone FROM zones))), 0),
  ('repeated_readings', (SELECT count(*) FROM fill_history) - (SELECT count(*) FROM (SELECT DISTINCT container_id, measured_at FROM fill_history)), 0),
  ('invalid_status', (SELECT count(*) FROM containers WHERE status IS NULL OR status NOT IN ('empty', 'normal', 'full', 'critical')), 0),
  ('invalid_fill', (SELECT count(*) FROM containers WHERE fill_rate < 0 OR fill_rate > 100), 0)
)
SELECT check_name AS "check", CAST(o AS DOUBLE) AS observed, CAST(th AS DOUBLE) AS threshold, o <= th AS passed FROM t
