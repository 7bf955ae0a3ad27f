WITH b AS (
  SELECT h.key_history, h.container_id, h.measured_at, h.fill_rate FROM fill_history h
  JOIN containers c ON c.key_container = h.container_id AND c.is_active
  WHERE NOT h.is_outlier
  QUALIFY row_number() OVER (PARTITION BY h.container_id, h.measured_at ORDER BY h.key_history) = 1
), t AS (
  SELECT container_id, CAST(row_number() OVER (ORDER BY count(*) DESC, container_id) AS INTEGER) AS rank FROM b GROUP BY 1 QUALIFY rank <= 5
)
SELECT t.rank, b.container_id, b.measured_at, b.fill_rate FROM b JOIN t USING (container_id)
