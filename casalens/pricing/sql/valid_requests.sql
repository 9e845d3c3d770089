-- Each request that describes a plausible home, once.
SELECT DISTINCT *
FROM price_requests
WHERE property_type IN ('Casa', 'Apartamento') AND area BETWEEN 20 AND 1000
    AND bedrooms BETWEEN 1 AND 10 AND bathrooms BETWEEN 1 AND 10 AND NOT isnan(area + bedrooms + bathrooms)
