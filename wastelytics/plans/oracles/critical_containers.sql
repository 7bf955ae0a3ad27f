SELECT CAST(row_number() OVER (ORDER BY fill_rate DESC, key_container) AS INTEGER) AS rank,
       key_container, fill_rate, fill_threshold_pct, status, zone_id
FROM containers WHERE is_active AND fill_rate > fill_threshold_pct
