SELECT g.user_id, g.badge_id, 'badge_earned' AS type, 'Nouveau badge débloqué !' AS title,
       'Vous avez obtenu le badge « ' || b.name || ' »' AS content, false AS is_read, min(g.earned_at) AS created_at
FROM user_badges g JOIN badges b ON b.key_badge = g.badge_id GROUP BY 1, 2, 3, 4, 5, 6
