WITH a AS (
  SELECT coalesce(t.name, 'Unknown') AS type FROM containers c LEFT JOIN container_types t ON t.key_type = c.type_id
  WHERE c.is_active
)
SELECT type, count(*) AS count, round(100.0 * count(*) / (SELECT count(*) FROM a), 1) AS pct FROM a GROUP BY 1
