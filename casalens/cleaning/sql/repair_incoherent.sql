SELECT row_no,
    CASE WHEN NOT area_blanked THEN surface_total END AS surface_total,
    CASE WHEN NOT area_blanked THEN surface_covered END AS surface_covered,
    CASE WHEN NOT area_blanked THEN area END AS area,
    CASE WHEN NOT bedrooms_blanked THEN bedrooms END AS bedrooms,
    CASE WHEN NOT coordinates_blanked THEN lat END AS lat,
    CASE WHEN NOT coordinates_blanked THEN lon END AS lon,
    area_blanked, bedrooms_blanked, coordinates_blanked
FROM (
    SELECT *,
        coalesce(surface_covered > surface_total, false) AS area_blanked,
        coalesce(bedrooms = 0 OR bedrooms > rooms, false) AS bedrooms_blanked,
        lat IS NOT NULL AND (lon IS NULL OR lat < -4.3 OR lat > 13.5 OR lon < -79.1 OR lon > -66.8)
            AS coordinates_blanked
    FROM ${export_fates}
    WHERE step IS NULL OR step > 6
)
