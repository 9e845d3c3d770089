SELECT ciudad, count(*) AS cerrados, median(dias_publicado) AS dias,
    100 * avg((dias_publicado > 180)::INT) AS lentos,
    row_number() OVER (ORDER BY median(dias_publicado) DESC, ciudad)::INT AS position
FROM ${clean_listings}
WHERE ciudad <> 'Sin dato' AND dias_publicado >= 0
GROUP BY ciudad
HAVING count(*) >= 100
