SELECT (3 - bit_count(grouping(city, kind, month)))::INT AS level,
    coalesce(city, '*') AS ciudad, coalesce(kind, '*') AS tipo, coalesce(month, '*') AS mes,
    count(*) AS homes, count(*) FILTER (esta_activo) AS active, avg(precio_millones) AS mean_price,
    median(precio_m2) / 1e6 AS median_m2
FROM (
    SELECT ciudad AS city, property_type AS kind, coalesce(strftime(start_date, '%Y-%m'), 'Sin dato') AS month,
        esta_activo, precio_millones, precio_m2
    FROM ${clean_listings}
)
GROUP BY ROLLUP (city, kind, month)
HAVING count(*) > 0
