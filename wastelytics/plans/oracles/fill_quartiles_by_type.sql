WITH b AS (
  SELECT h.key_history, h.container_id, h.measured_at, h.fill_rate FROM fill_history h
  JOIN containers c ON c.key_container = h.container_id AND c.is_active
  WHERE NOT h.is_outlier
  QUALIFY row_number() OVER (PARTITION BY h.container_id, h.measured_at ORDER BY h.key_history) = 1
), x AS (SELECT c.type_id, CAST(b.fill_rate AS DOUBLE) AS v FROM b JOIN containers c ON c.key_container = b.container_id),
q AS (
  SELECT type_id, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM x GROUP BY 1
), f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.type_id, f.n, f.q1, f.median, f.q3,
  min(x.v) FILTER (WHERE x.v >= f.lo) AS lower_whisker, max(x.v) FILTER (WHERE x.v <= f.hi) AS upper_whisker,
  count(*) FILTER (WHERE x.v < f.lo OR x.v > f.hi) AS beyond_count
FROM f JOIN x ON x.type_id IS NOT DISTINCT FROM f.type_id
GROUP BY f.type_id, f.n, f.q1, f.median, f.q3
