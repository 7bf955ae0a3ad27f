WITH b AS (
  SELECT h.key_history, h.container_id, h.measured_at, h.fill_rate FROM fill_history h
  JOIN containers c ON c.key_container = h.container_id AND c.is_active
  WHERE NOT h.is_outlier
  QUALIFY row_number() OVER (PARTITION BY h.container_id, h.measured_at ORDER BY h.key_history) = 1
), g AS (
  SELECT container_id, (epoch_us(measured_at) - epoch_us(lag(measured_at) OVER (PARTITION BY container_id ORDER BY measured_at))) / 6e7 AS gap FROM b
), m AS (SELECT container_id, quantile_cont(gap, 0.5) AS med FROM g WHERE gap IS NOT NULL GROUP BY 1),
cad AS (
  SELECT quantile_cont(med, 0.5) AS median_gap_min FROM m
), s AS (
  SELECT median_gap_min, CAST(greatest(1, round_even(60 / median_gap_min, 0)) AS INTEGER) AS shift_1h,
         CAST(greatest(1, round_even(1440 / median_gap_min, 0)) AS INTEGER) AS shift_24h,
         CAST(greatest(1, round_even(10080 / median_gap_min, 0)) AS INTEGER) AS shift_7d FROM cad
)
SELECT * FROM s
