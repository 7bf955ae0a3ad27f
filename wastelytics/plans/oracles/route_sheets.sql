SELECT r.key_route, s.key_step, coalesce(r.name, CAST(r.key_route AS VARCHAR)) AS route_label,
       coalesce(strftime(r.scheduled_at, '%Y-%m-%d'), '—') AS route_date,
       coalesce(printf('%.2f', CAST(r.distance_m AS DECIMAL(18, 5)) / 1000), '—') AS distance_km,
       CAST(s.step_order AS VARCHAR) AS step, CAST(s.container_id AS VARCHAR) AS container,
       CASE WHEN s.collected THEN 'Yes' ELSE 'No' END AS collected,
       coalesce(printf('%.1f', round(s.volume_collected_l, 1)), '—') AS volume,
       coalesce(strftime(s.collected_at, '%H:%M'), '—') AS collected_time
FROM route_steps s JOIN routes r ON r.key_route = s.route_id
