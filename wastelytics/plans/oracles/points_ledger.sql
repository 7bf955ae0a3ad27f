SELECT user_id, 'signalement' AS action_type, 10 AS points, key_signalement AS reference_id, created_at AS earned_at
FROM signalements WHERE user_id IS NOT NULL
UNION ALL
SELECT g.user_id, 'badge_earned', b.points_value, g.badge_id, min(g.earned_at)
FROM user_badges g JOIN badges b ON b.key_badge = g.badge_id WHERE b.points_value > 0
GROUP BY g.user_id, g.badge_id, b.points_value
