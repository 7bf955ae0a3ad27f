WITH ledger AS (
  SELECT user_id, 10 AS points, created_at AS earned_at FROM signalements WHERE user_id IS NOT NULL
  UNION ALL
  SELECT g.user_id, b.points_value, min(g.earned_at) FROM user_badges g JOIN badges b ON b.key_badge = g.badge_id
  WHERE b.points_value > 0 GROUP BY g.user_id, g.badge_id, b.points_value
)
, earned AS (SELECT DISTINCT user_id, badge_id FROM user_badges),
cand AS (
  SELECT u.key_user AS user_id, b.* FROM users u CROSS JOIN badges b
  WHERE NOT EXISTS (SELECT 1 FROM earned e WHERE e.user_id = u.key_user AND e.badge_id = b.key_badge)
),
best AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY user_id, category ORDER BY points_value, key_badge) = 1
)
SELECT best.user_id, best.category, best.key_badge AS badge_id, best.name AS badge_name, best.points_value,
       coalesce(TRY_CAST(nullif(regexp_extract(best.condition_sql, '>=\s*(\d+)', 1), '') AS INTEGER), 1) AS target,
       CASE WHEN best.category = 'signalement' THEN (SELECT count(*) FROM signalements s WHERE s.user_id = best.user_id)
            WHEN best.category = 'collecte' THEN (SELECT count(*) FROM collections k WHERE k.agent_id = best.user_id)
            ELSE coalesce((SELECT sum(points) FROM ledger l WHERE l.user_id = best.user_id), 0) END AS current_progress
FROM best
