WITH r AS (SELECT * FROM routes WHERE scheduled_at BETWEEN DATE '2026-04-01' AND DATE '2026-05-01'),
k AS (
  SELECT k.*, c.fill_threshold_pct FROM collections k LEFT JOIN containers c ON c.key_container = k.container_id
  WHERE k.route_id IN (SELECT key_route FROM r)
)
SELECT (SELECT count(*) FROM r) AS total_routes,
       (SELECT CAST(coalesce(sum(distance_m), 0) / 1000 AS DOUBLE) FROM r) AS total_distance_km,
       (SELECT count(*) FROM k) AS total_collections,
       CASE WHEN (SELECT count(*) FROM r) = 0 THEN 0.0
            ELSE round(CAST((SELECT count(*) FROM k) AS DECIMAL(38, 6)) / (SELECT count(*) FROM r), 1) END AS avg_containers_per_route,
       (SELECT count(*) FROM k WHERE fill_rate_before > fill_threshold_pct) AS overflows_avoided
