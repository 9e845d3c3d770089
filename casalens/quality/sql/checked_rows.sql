-- Each listing with one column per check that looks at it alone.
SELECT row_no, id,
    price = 0 AS zero_price,
    price > 5e9 AS huge_price,
    operation_type = 'Venta' AND price_period = 'Mensual' AS monthly_sale,
    surface_covered > surface_total AS covered_over_total,
    surface_total > 1000 AS huge_area,
    bedrooms = 0 AS zero_bedrooms,
    bedrooms > rooms AS bedrooms_over_rooms,
    bathrooms > 10 AS many_bathrooms,
    lat IS NOT NULL AND (lon IS NULL OR lat < -4.3 OR lat > 13.5 OR lon < -79.1 OR lon > -66.8) AS outside_country,
    currency <> 'COP' AS other_currency,
    l1 IS DISTINCT FROM 'Colombia' AS other_country
FROM ${export_rows}
