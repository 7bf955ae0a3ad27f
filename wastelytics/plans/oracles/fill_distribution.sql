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
SELECT CAST(least(floor(avg_cents / 1000) * 10, 90) AS INTEGER) AS bucket_min,
       CAST(least(floor(avg_cents / 1000) * 10, 90) + 10 AS INTEGER) AS bucket_max, count(*) AS count
FROM d GROUP BY 1, 2
