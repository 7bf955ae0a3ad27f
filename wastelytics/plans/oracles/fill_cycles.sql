WITH events AS (
  SELECT container_id, measured_at AS happened, 1 AS kind, min(key_history) AS tie, arg_min(fill_rate, key_history) AS level
  FROM fill_history GROUP BY container_id, measured_at
  UNION ALL
  SELECT container_id, collected_at, 0, key_collection, fill_rate_after FROM collections
), marked AS (
  SELECT e.*, lag(level, 1, 0) OVER w AS prev, lag(kind) OVER w AS prev_kind,
    last_value(CASE WHEN kind = 0 THEN tie END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cycle
  FROM events e WINDOW w AS (PARTITION BY container_id ORDER BY happened, kind, tie)
), judged AS (
  SELECT m.*, abs(level - prev) > 40 AS jump, fill_threshold_pct AS lim
  FROM marked m LEFT JOIN containers ON key_container = container_id WHERE kind = 1 AND cycle IS NOT NULL
), cycles AS (
  SELECT cycle, count(*) AS readings, count(*) FILTER (jump) AS jumps,
    min(happened) FILTER (NOT jump AND level > lim AND prev_kind = 1 AND prev <= lim) AS passed
  FROM judged GROUP BY cycle
)
SELECT key_collection, container_id, collected_at AS emptied_at,
  lead(collected_at) OVER (PARTITION BY container_id ORDER BY collected_at, key_collection) AS ended_at,
  coalesce(readings, 0) AS readings, coalesce(jumps, 0) AS jumps,
  date_diff('microsecond', collected_at, passed) / 3600000000.0::DOUBLE AS hours_to_threshold
FROM collections LEFT JOIN cycles ON cycle = key_collection
