-- The homes, each judged against its area at its city's median price per m².
SELECT *, round(100 * (precio_millones - precio_estimado) / precio_estimado, 6) AS diferencia_pct,
    CASE
        WHEN diferencia_pct < -15 THEN 'Por debajo del valor estimado'
        WHEN diferencia_pct > 15 THEN 'Por encima del valor estimado'
        ELSE 'Cerca del valor estimado'
    END AS estado_precio
FROM (SELECT *, area * median(precio_m2) OVER (PARTITION BY ciudad) / 1e6 AS precio_estimado FROM ${clean_listings})
