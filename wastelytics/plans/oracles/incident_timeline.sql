WITH r AS (
  SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate FROM fill_history
  WHERE CAST(measured_at AS DATE) = DATE '2026-04-30' GROUP BY 1, 2
)
SELECT created_at AS "timestamp", 'signalement' AS type, zone_id, container_id, description, CAST(NULL AS VARCHAR) AS content
FROM signalements WHERE CAST(created_at AS DATE) = DATE '2026-04-30'
UNION ALL
SELECT r.measured_at, 'threshold_breach', CAST(NULL AS BIGINT), r.container_id, 'Conteneur — seuil dépassé',
       'Conteneur ' || r.container_id || ' : taux de remplissage ' || printf('%.2f', r.fill_rate)
       || ' % (seuil configuré : ' || printf('%.2f', c.fill_threshold_pct) || ' %)'
FROM r JOIN containers c ON c.key_container = r.container_id WHERE r.fill_rate > c.fill_threshold_pct
