WITH profile AS (
    SELECT grupo, count(*) AS avisos, 100.0 * count(*) / sum(count(*)) OVER () AS pct, avg(area) AS area,
        avg(precio_millones) AS precio, avg(precio_m2) / 1e6 AS m2, avg(bedrooms) AS dormitorios,
        avg(bathrooms) AS banos
    FROM ${assigned_homes}
    GROUP BY grupo
),
three AS (FROM profile ORDER BY area DESC, grupo OFFSET 1),
two AS (FROM three ORDER BY m2 DESC, grupo OFFSET 1),
one AS (FROM two ORDER BY precio, grupo OFFSET 1)
SELECT grupo,
    CASE
        WHEN NOT EXISTS (FROM one) THEN NULL
        WHEN grupo IN (SELECT grupo FROM one) THEN 'Amplios de precio alto'
        WHEN grupo IN (SELECT grupo FROM two) THEN 'Económicos estándar'
        WHEN grupo IN (SELECT grupo FROM three) THEN 'Compactos en zona cara'
        ELSE 'Grandes propiedades'
    END AS segmento,
    * EXCLUDE (grupo)
FROM profile
