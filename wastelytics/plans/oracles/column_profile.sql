SELECT * FROM (
  SELECT 'fill_rate' AS "column", count(fill_rate) AS count, count(*) - count(fill_rate) AS null_count, avg(CAST(fill_rate AS DOUBLE)) AS mean,
         stddev_samp(CAST(fill_rate AS DOUBLE)) AS stddev, CAST(min(fill_rate) AS DOUBLE) AS min,
         quantile_cont(CAST(fill_rate AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(fill_rate AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(fill_rate AS DOUBLE), 0.75) AS q3, CAST(max(fill_rate) AS DOUBLE) AS max FROM fill_history
  UNION ALL
  SELECT 'temperature', count(temperature), count(*) - count(temperature), avg(CAST(temperature AS DOUBLE)), stddev_samp(CAST(temperature AS DOUBLE)),
         CAST(min(temperature) AS DOUBLE), quantile_cont(CAST(temperature AS DOUBLE), 0.25), quantile_cont(CAST(temperature AS DOUBLE), 0.5),
         quantile_cont(CAST(temperature AS DOUBLE), 0.75), CAST(max(temperature) AS DOUBLE) FROM fill_history
  UNION ALL
  SELECT 'battery_pct', count(battery_pct), count(*) - count(battery_pct), avg(CAST(battery_pct AS DOUBLE)), stddev_samp(CAST(battery_pct AS DOUBLE)),
         CAST(min(battery_pct) AS DOUBLE), quantile_cont(CAST(battery_pct AS DOUBLE), 0.25), quantile_cont(CAST(battery_pct AS DOUBLE), 0.5),
         quantile_cont(CAST(battery_pct AS DOUBLE), 0.75), CAST(max(battery_pct) AS DOUBLE) FROM fill_history
)
