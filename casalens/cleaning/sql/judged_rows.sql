-- The relation `raw` with each row's area and the first row rule that it breaks, null if it is usable.
SELECT *,
    CASE
        WHEN operation_type IS DISTINCT FROM 'Venta' THEN 1
        WHEN property_type IS NULL OR property_type NOT IN ('Casa', 'Apartamento') THEN 2
        WHEN l1 IS DISTINCT FROM 'Colombia' THEN 3
        WHEN price_period = 'Mensual' THEN 4
        WHEN currency IS DISTINCT FROM 'COP' THEN 5
        WHEN price IS NULL OR area IS NULL OR surface_covered > surface_total THEN 7
        WHEN price < 3e7 OR price > 5e9 THEN 8
        WHEN area < 20 OR area > 1000 THEN 9
        WHEN bedrooms IS NULL OR bathrooms IS NULL OR bedrooms > rooms
            OR least(bedrooms, bathrooms) < 1 OR greatest(bedrooms, bathrooms) > 10 THEN 10
    END AS failed
FROM (SELECT *, coalesce(surface_total, surface_covered) AS area FROM raw)
