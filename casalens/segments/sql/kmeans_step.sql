SELECT grupo, count(id) AS homes, coalesce(sum(distance * distance), 0) AS inertia,
    coalesce(avg(z_area), centre[1]) AS z_area, coalesce(avg(z_precio_m2), centre[2]) AS z_precio_m2,
    coalesce(avg(z_bedrooms), centre[3]) AS z_bedrooms, coalesce(avg(z_bathrooms), centre[4]) AS z_bathrooms
FROM ${agreed_centres} LEFT JOIN ${assigned_homes} USING (grupo)
GROUP BY grupo, centre
