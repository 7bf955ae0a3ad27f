WITH r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate
  FROM fill_history WHERE NOT is_outlier GROUP BY 1, 2
), d AS (
  SELECT r.container_id, CAST(r.measured_at AS DATE) AS day,
         (2 * CAST(sum(r.fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*)) AS avg_cents
  FROM r JOIN containers c ON c.key_container = r.container_id
  WHERE CAST(r.measured_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
  GROUP BY 1, 2
)
, p AS (
  SELECT day, (2 * sum(avg_cents) + count(*)) // (2 * count(*)) AS cents FROM d GROUP BY 1
)
SELECT day AS date, cents / 100.0 AS avg_fill_rate,
       ((2 * sum(cents) OVER w + count(*) OVER w) // (2 * count(*) OVER w)) / 100.0 AS moving_avg_7d
FROM p WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
