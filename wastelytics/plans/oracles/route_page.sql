WITH f AS (
  SELECT key_route, name, scheduled_at, distance_m FROM routes
  WHERE status = 'terminee' AND scheduled_at BETWEEN DATE '2026-04-01' AND DATE '2026-05-01'
)
SELECT CAST(row_number() OVER (ORDER BY scheduled_at DESC NULLS FIRST, key_route) AS INTEGER) AS position,
       key_route, name, scheduled_at, distance_m, (SELECT count(*) FROM f) AS total
FROM f QUALIFY position <= 20
