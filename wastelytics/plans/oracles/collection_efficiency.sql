WITH v AS (
  SELECT r.key_route AS route_id, r.distance_m / 1000.0::DOUBLE AS distance_km,
    (SELECT CAST(coalesce(sum(c.volume_collected_l), 0) AS DOUBLE) FROM collections c WHERE c.route_id = r.key_route) AS volume_collected_l,
    (SELECT count(*) FROM route_steps s WHERE s.route_id = r.key_route) AS stops,
    (SELECT count(*) FROM route_steps s WHERE s.route_id = r.key_route AND s.collected) AS stops_collected
  FROM routes r
)
SELECT route_id, distance_km, volume_collected_l, CASE WHEN distance_km > 0 THEN volume_collected_l / distance_km END AS litres_per_km,
  stops, stops_collected, CASE WHEN stops > 0 THEN 100.0::DOUBLE * stops_collected / stops END AS collected_pct
FROM v
