SELECT CAST(date_trunc('month', measured_at) AS DATE) AS month, date_trunc('month', measured_at) < DATE '2026-04-01' AS archived,
  count(*) AS readings, count(DISTINCT container_id) AS containers, min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at
FROM fill_history GROUP BY 1, 2
