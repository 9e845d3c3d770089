-- The scaled homes with their nearest agreed centre and the distance to it.
SELECT *, list_min(distances) AS distance, list_position(distances, list_min(distances)) - 1 AS grupo
FROM (
    SELECT *, [list_distance(centre, [z_area, z_precio_m2, z_bedrooms, z_bathrooms]) FOR centre IN centres] AS distances
    FROM (SELECT *, (SELECT list(centre ORDER BY grupo) FROM ${agreed_centres}) AS centres FROM ${scaled_homes})
)
