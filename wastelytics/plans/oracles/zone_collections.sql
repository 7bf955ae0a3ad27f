SELECT c.zone_id, z.name AS zone_name, count(*) AS collection_count, coalesce(sum(k.volume_collected_l), 0) AS volume_l
FROM collections k JOIN containers c ON c.key_container = k.container_id
LEFT JOIN zones z ON z.key_zone = c.zone_id
WHERE c.zone_id IS NOT NULL AND CAST(k.collected_at AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-05-01'
GROUP BY 1, 2
