WITH terms AS (
  SELECT key_badge, category, points_value,
    unnest(regexp_split_to_array(trim(lower(condition_sql)), '\s+and\s+')) AS term
  FROM badges WHERE condition_sql IS NOT NULL
), parsed AS (
  SELECT key_badge, category, regexp_extract(term, '^(points|zones|count)\s*>=\s*(\d+)$', 1) AS name,
    try_cast(regexp_extract(term, '^(points|zones|count)\s*>=\s*(\d+)$', 2) AS BIGINT) AS least
  FROM terms
), judged AS (
  SELECT key_badge, category FROM parsed GROUP BY ALL
  HAVING bool_and(name <> '' AND (name <> 'count' OR category IN ('signalement', 'collecte', 'streak')))
), held AS (
  SELECT DISTINCT user_id, badge_id FROM user_badges
), days AS (
  SELECT user_id AS u, created_at::DATE AS d FROM signalements WHERE user_id IS NOT NULL
  UNION SELECT agent_id, collected_at::DATE FROM collections WHERE agent_id IS NOT NULL
), runs AS (
  SELECT u, count(*) AS n FROM (SELECT u, d - row_number() OVER (PARTITION BY u ORDER BY d)::INTEGER AS run FROM days) GROUP BY u, run
), done AS (
  SELECT key_user AS u,
    10 * (SELECT count(*) FROM signalements WHERE user_id = key_user)
      + coalesce((SELECT sum(points_value) FROM held JOIN badges ON key_badge = badge_id WHERE user_id = key_user), 0) AS points,
    (SELECT count(DISTINCT zone_id) FROM signalements WHERE user_id = key_user) AS zones,
    (SELECT count(*) FROM signalements WHERE user_id = key_user) AS reports,
    (SELECT count(*) FROM collections WHERE agent_id = key_user) AS rounds,
    coalesce((SELECT max(n) FROM runs WHERE runs.u = key_user), 0) AS streak
  FROM users
)
SELECT u AS user_id, j.key_badge AS badge_id, TIMESTAMP '2026-05-01' AS earned_at
FROM done CROSS JOIN judged j
WHERE NOT EXISTS (SELECT 1 FROM held WHERE user_id = u AND badge_id = j.key_badge)
  AND NOT EXISTS (SELECT 1 FROM parsed p WHERE p.key_badge = j.key_badge AND least > CASE name WHEN 'points' THEN points WHEN 'zones' THEN zones
    ELSE CASE j.category WHEN 'signalement' THEN reports WHEN 'collecte' THEN rounds ELSE streak END END)
