SELECT request_id, count(id)::INT AS comparables, min(id) FILTER (closeness = 1) AS nearest_id,
    min(area) * median(precio_m2) / 1e6 AS precio_estimado
FROM (
    SELECT request_id, request.area, id, precio_m2,
        row_number() OVER (PARTITION BY request_id ORDER BY abs(home.area - request.area), row_no) AS closeness
    FROM ${valid_requests} AS request
    LEFT JOIN ${clean_listings} AS home USING (l3, property_type, bedrooms)
)
WHERE closeness <= 10
GROUP BY request_id
