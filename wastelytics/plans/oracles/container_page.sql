WITH f AS (
  SELECT key_container, fill_rate, status, zone_id FROM containers
  WHERE is_active AND fill_rate BETWEEN 50 AND 100
)
SELECT f.*, (SELECT count(*) FROM f) AS total FROM f ORDER BY key_container LIMIT 20 OFFSET 20
