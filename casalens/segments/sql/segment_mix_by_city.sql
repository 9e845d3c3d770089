SELECT ciudad, grupo, segmento, count(*) AS avisos, avg(precio_millones) AS precio,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY ciudad) AS pct
FROM ${assigned_homes} JOIN (SELECT grupo, segmento FROM ${fixed_segment_profile}) USING (grupo)
GROUP BY ciudad, grupo, segmento
