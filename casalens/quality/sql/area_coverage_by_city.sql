SELECT coalesce(l3, 'Sin dato') AS ciudad, count(area) AS with_area, count(*) - count(area) AS without_area,
    median(price / 1e6) FILTER (area IS NOT NULL) AS median_with,
    median(price / 1e6) FILTER (area IS NULL) AS median_without
FROM ${searched_rows}
WHERE home_sale AND currency = 'COP' AND price_period IS DISTINCT FROM 'Mensual' AND price BETWEEN 3e7 AND 5e9
GROUP BY ALL
