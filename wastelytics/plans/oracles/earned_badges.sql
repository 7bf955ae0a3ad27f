WITH g AS (SELECT user_id, badge_id, min(earned_at) AS earned_at FROM user_badges GROUP BY 1, 2)
SELECT g.user_id, CAST(row_number() OVER (PARTITION BY g.user_id ORDER BY g.earned_at DESC, g.badge_id) AS INTEGER) AS position,
       g.badge_id, b.name, b.category, g.earned_at
FROM g JOIN badges b ON b.key_badge = g.badge_id
