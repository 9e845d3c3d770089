WITH raw AS (
    SELECT * EXCLUDE (area) REPLACE (CASE WHEN area IS NULL THEN text_area ELSE surface_total END AS surface_total),
        CASE WHEN area IS NULL THEN 'text' ELSE 'column' END AS area_source
    FROM ${searched_rows}
)
SELECT id, coalesce(l3, 'Sin dato') AS ciudad, area, price / 1e6 AS precio_millones, price / area AS precio_m2,
    area_source
FROM ${row_fates}
WHERE step IS NULL
