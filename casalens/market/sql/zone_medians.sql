-- The median price per m² of every named zone with at least 30 homes.
SELECT ciudad, zona, count(*) AS avisos, median(precio_m2) / 1e6 AS m2
FROM ${clean_listings}
WHERE ciudad <> 'Sin dato' AND zona <> 'Sin dato'
GROUP BY ALL
HAVING count(*) >= 30
