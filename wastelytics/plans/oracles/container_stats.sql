SELECT count(*) AS total_active,
       coalesce(((2 * CAST(sum(fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*))) / 100.0, 0) AS avg_fill_rate,
       coalesce(floor(quantile_cont(CAST(fill_rate * 100 AS BIGINT), 0.5) + 0.5) / 100, 0) AS median_fill_rate,
       coalesce(round(100.0 * count(*) FILTER (WHERE fill_rate > fill_threshold_pct) / count(*), 2), 0) AS overflow_rate_pct,
       count(*) FILTER (WHERE status = 'empty') AS count_empty,
       count(*) FILTER (WHERE status = 'normal') AS count_normal,
       count(*) FILTER (WHERE status = 'full') AS count_full,
       count(*) FILTER (WHERE status = 'critical') AS count_critical
FROM containers WHERE is_active
