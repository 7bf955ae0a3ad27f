WITH r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate FROM fill_history WHERE NOT is_outlier GROUP BY 1, 2
), cd AS (
  SELECT c.zone_id, r.container_id, CAST(measured_at AS DATE) AS day,
    (2 * CAST(sum(r.fill_rate) * 100 AS BIGINT) + count(*)) // (2 * count(*)) AS cents
  FROM r JOIN containers c ON c.key_container = r.container_id GROUP BY ALL
), zd AS (
  SELECT zone_id, day, name AS zone_name, (2 * sum(cents) + count(*)) // (2 * count(*)) AS cents
  FROM cd JOIN zones ON key_zone = zone_id GROUP BY ALL
)
SELECT a.zone_id, a.day, a.zone_name, a.cents / 100.0 AS avg_fill_rate, b.cents / 100.0 AS previous_week, (a.cents - b.cents) / 100.0 AS change
FROM zd a LEFT JOIN zd b ON b.zone_id = a.zone_id AND b.day = a.day - 7
