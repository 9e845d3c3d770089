SELECT *,
    CASE WHEN diferencia_pct < 0 THEN 'Por debajo del valor estimado' ELSE 'Por encima del valor estimado' END
        AS estado_precio
FROM (
    SELECT update_id, id, rate * area / 1e6 AS precio_estimado,
        round(100 * (price / 1e6 - precio_estimado) / precio_estimado, 6) AS diferencia_pct
    FROM ${usable_updates}
    JOIN (SELECT ciudad, median(precio_m2) AS rate FROM ${clean_listings} GROUP BY ciudad) ON ciudad = l3
    WHERE end_date LIKE '9999%' AND l3 <> 'Sin dato'
)
WHERE abs(diferencia_pct) > 15
