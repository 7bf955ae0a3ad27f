WITH m AS (
  SELECT strftime(scheduled_at, '%Y-%m') AS month, coalesce(sum(distance_m), 0) / 1000 AS km
  FROM routes WHERE status = 'terminee' AND scheduled_at BETWEEN DATE '2026-03-01' AND DATE '2026-05-01' GROUP BY 1
)
SELECT month, CAST(km AS DOUBLE) AS distance_km, round(km * 1.20, 2) AS total_cost,
       round(km * 0.20 * 1.20, 2) AS estimated_savings, round(km * 0.20 * 0.27, 1) AS co2_saved_kg
FROM m
