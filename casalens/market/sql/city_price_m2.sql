SELECT ciudad, count(*) AS avisos, median(precio_m2) / 1e6 AS m2, median(precio_millones) AS precio,
    row_number() OVER (ORDER BY median(precio_m2) DESC, ciudad)::INT AS position
FROM ${clean_listings}
WHERE ciudad <> 'Sin dato'
GROUP BY ciudad
HAVING count(*) >= 100
