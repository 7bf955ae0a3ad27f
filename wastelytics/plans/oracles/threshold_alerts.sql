WITH r AS (SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate FROM fill_history GROUP BY 1, 2)
SELECT r.container_id, r.measured_at AS created_at, 'threshold_breach' AS type, CAST(NULL AS BIGINT) AS user_id,
       'Conteneur — seuil dépassé' AS title,
       'Conteneur ' || r.container_id || ' : taux de remplissage ' || printf('%.2f', r.fill_rate)
       || ' % (seuil configuré : ' || printf('%.2f', c.fill_threshold_pct) || ' %)' AS content
FROM r JOIN containers c ON c.key_container = r.container_id WHERE r.fill_rate > c.fill_threshold_pct
