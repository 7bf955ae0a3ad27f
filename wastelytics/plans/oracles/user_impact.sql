WITH ledger AS (
  SELECT user_id, 10 AS points, created_at AS earned_at FROM signalements WHERE user_id IS NOT NULL
  UNION ALL
  SELECT g.user_id, b.points_value, min(g.earned_at) FROM user_badges g JOIN badges b ON b.key_badge = g.badge_id
  WHERE b.points_value > 0 GROUP BY g.user_id, g.badge_id, b.points_value
)
SELECT u.key_user AS user_id,
       coalesce((SELECT sum(points) FROM ledger l WHERE l.user_id = u.key_user), 0) AS total_points,
       (SELECT count(*) FROM signalements s WHERE s.user_id = u.key_user) AS signalement_count,
       (SELECT count(*) FROM collections k WHERE k.agent_id = u.key_user) AS collection_count,
       (SELECT min(earned_at) FROM ledger l WHERE l.user_id = u.key_user) AS since,
       round(0.27 * (SELECT count(*) FROM collections k WHERE k.agent_id = u.key_user)
             + 0.135 * (SELECT count(*) FROM signalements s WHERE s.user_id = u.key_user), 1) AS co2_saved_kg
FROM users u
