WITH homes AS ${clean_listings},
main AS (SELECT ciudad FROM homes GROUP BY ciudad ORDER BY count(*) DESC, ciudad LIMIT 20)
SELECT id, CASE WHEN ciudad IN (FROM main) THEN ciudad ELSE 'Otras' END AS ciudad_ml,
    area, bedrooms, bathrooms, es_casa, precio_millones
FROM homes
