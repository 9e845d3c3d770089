WITH flags AS (
    SELECT estado_precio, count(*) AS avisos, median(dias_publicado) AS dias_mediana,
        100 * avg((dias_publicado > 180)::INT) AS pct_mas_180
    FROM ${city_rated_homes}
    WHERE dias_publicado >= 0
    GROUP BY ALL
)
SELECT *,
    (SELECT dias_mediana FROM flags WHERE estado_precio LIKE 'Por encima%')
        > (SELECT dias_mediana + 5 FROM flags WHERE estado_precio LIKE 'Cerca%') AS overpriced_slower
FROM flags
