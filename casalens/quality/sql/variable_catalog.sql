SELECT column_name,
    CASE
        WHEN column_name IN ('lat', 'lon', 'rooms', 'bedrooms', 'bathrooms', 'surface_total', 'surface_covered',
            'price') THEN 'number'
        WHEN missing IS NOT NULL THEN 'text'
    END AS data_type,
    missing_pct, role
FROM ${column_gaps} FULL JOIN column_roles USING (column_name)
