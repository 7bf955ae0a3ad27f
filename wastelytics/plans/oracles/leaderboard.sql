WITH ledger AS (
  SELECT user_id, 10 AS points, created_at AS earned_at FROM signalements WHERE user_id IS NOT NULL
  UNION ALL
  SELECT g.user_id, b.points_value, min(g.earned_at) FROM user_badges g JOIN badges b ON b.key_badge = g.badge_id
  WHERE b.points_value > 0 GROUP BY g.user_id, g.badge_id, b.points_value
)
, t AS (SELECT user_id, sum(points) AS total_points FROM ledger GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY t.total_points DESC, t.user_id) AS INTEGER) AS rank, t.user_id, u.name, u.first_name,
       CAST(t.total_points AS BIGINT) AS total_points
FROM t JOIN users u ON u.key_user = t.user_id QUALIFY rank <= 100
