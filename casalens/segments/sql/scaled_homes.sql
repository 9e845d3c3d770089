-- The homes with their four features in population standard deviations from the mean.
SELECT *,
    coalesce((area - avg(area) OVER ()) / nullif(stddev_pop(area) OVER (), 0), 0) AS z_area,
    coalesce((precio_m2 - avg(precio_m2) OVER ()) / nullif(stddev_pop(precio_m2) OVER (), 0), 0) AS z_precio_m2,
    coalesce((bedrooms - avg(bedrooms) OVER ()) / nullif(stddev_pop(bedrooms) OVER (), 0), 0) AS z_bedrooms,
    coalesce((bathrooms - avg(bathrooms) OVER ()) / nullif(stddev_pop(bathrooms) OVER (), 0), 0) AS z_bathrooms
FROM ${clean_listings}
