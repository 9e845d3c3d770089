SELECT row_no, id, dates.start_date, dates.end_date,
    CASE WHEN inside THEN lat END AS lat, CASE WHEN inside OR lat IS NULL THEN lon END AS lon,
    l1, l2, l3, l4, rooms, bedrooms, bathrooms, surface_total, surface_covered, price, currency, price_period,
    property_type, operation_type, esta_activo, dias_publicado, area, price / 1e6 AS precio_millones,
    price / area AS precio_m2, (property_type = 'Casa')::INT AS es_casa,
    coalesce(l3, 'Sin dato') AS ciudad, coalesce(l4, 'Sin dato') AS zona
FROM (SELECT *, lat BETWEEN -4.3 AND 13.5 AND lon BETWEEN -79.1 AND -66.8 AS inside FROM ${export_fates})
JOIN ${listing_lifetimes} AS dates USING (row_no)
WHERE step IS NULL
