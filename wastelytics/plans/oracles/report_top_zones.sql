WITH k AS (
  SELECT coalesce(z.name, '—') AS zone_name, k.volume_collected_l
  FROM collections k LEFT JOIN containers c ON c.key_container = k.container_id LEFT JOIN zones z ON z.key_zone = c.zone_id
  WHERE CAST(k.collected_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
), g AS (
  SELECT zone_name, count(*) AS collection_count, CAST(coalesce(sum(volume_collected_l), 0) AS DOUBLE) AS volume_l FROM k GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY volume_l DESC, zone_name) AS INTEGER) AS rank, zone_name, collection_count, volume_l
FROM g QUALIFY rank <= 10
