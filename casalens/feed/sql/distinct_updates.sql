-- Each update once, with NaN read as null.
SELECT DISTINCT * REPLACE (
    if(isnan(lat), NULL, lat) AS lat,
    if(isnan(lon), NULL, lon) AS lon,
    if(isnan(rooms), NULL, rooms) AS rooms,
    if(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
    if(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
    if(isnan(surface_total), NULL, surface_total) AS surface_total,
    if(isnan(surface_covered), NULL, surface_covered) AS surface_covered,
    if(isnan(price), NULL, price) AS price)
FROM listing_updates
