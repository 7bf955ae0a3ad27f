WITH r AS (SELECT container_id, measured_at, arg_min(fill_rate, key_history) AS fill_rate FROM fill_history GROUP BY 1, 2),
p AS (SELECT r.*, coalesce(lag(fill_rate) OVER (PARTITION BY container_id ORDER BY measured_at), 0) AS previous_fill FROM r)
SELECT container_id, measured_at, fill_rate, CAST(previous_fill AS DECIMAL(5, 2)) AS previous_fill, abs(fill_rate - previous_fill) > 40 AS is_jump FROM p
