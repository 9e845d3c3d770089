WITH zones AS ${zone_price_m2}
SELECT 'dearest_city' AS finding, ciudad AS subject, m2 AS value FROM ${city_price_m2} WHERE position = 1
UNION ALL (SELECT 'dearest_zone', zona, m2 FROM zones ORDER BY m2 DESC, zona LIMIT 1)
UNION ALL SELECT 'cheapest_zone', zona, m2 FROM zones WHERE position = 1
UNION ALL SELECT 'slowest_city', ciudad, dias FROM ${rotation_by_city} WHERE position = 1
UNION ALL SELECT 'active_pct', NULL, active_pct FROM ${active_share}
UNION ALL SELECT 'area_correlation', NULL, correlation FROM ${price_correlations} WHERE feature = 'area'
UNION ALL SELECT 'support_correlation', NULL, correlation FROM ${support_correlation}
