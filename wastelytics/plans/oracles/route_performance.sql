SELECT r.key_route AS route_id, CAST(coalesce(r.distance_m / 1000, 0) AS DOUBLE) AS distance_km,
       CAST(coalesce((SELECT sum(volume_collected_l) FROM collections k WHERE k.route_id = r.key_route), 0) AS DOUBLE) AS volume_collected_l,
       (SELECT count(*) FROM route_steps s WHERE s.route_id = r.key_route) AS container_count
FROM routes r WHERE r.scheduled_at BETWEEN DATE '2026-04-01' AND DATE '2026-05-01'
