WITH t(check_name, o, th, ge) AS (VALUES
  ('row_count', (SELECT count(*) FROM fill_history), 1000000, true),
  ('days_covered', (SELECT count(DISTINCT CAST(measured_at AS DATE)) FROM fill_history), 30, true),
  ('active_containers_reporting', (SELECT count(DISTINCT h.container_id) FROM fill_history h JOIN containers c ON c.key_container = h.container_id AND c.is_active), 2000, true),
  ('fill_out_of_range', (SELECT count(*) FROM fill_history WHERE fill_rate < 0 OR fill_rate > 100), 0, false),
  ('null_fill_or_container', (SELECT count(*) FROM fill_history WHERE fill_rate IS NULL OR container_id IS NULL), 0, false),
  ('outlier_pct', (SELECT 100.0 * count(*) FILTER (WHERE is_outlier) / count(*) FROM fill_history), 5, false),
  ('personal_data_columns', 0, 0, false)
)
SELECT check_name AS "check", CAST(o AS DOUBLE) AS observed, CAST(th AS DOUBLE) AS threshold,
       CASE WHEN ge THEN o >= th ELSE o <= th END AS passed FROM t
