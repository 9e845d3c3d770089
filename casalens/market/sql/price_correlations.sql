SELECT unnest(['area', 'bedrooms', 'bathrooms']) AS feature, homes, nullif(unnest(figures), 'NaN') AS correlation
FROM (
    SELECT count(*) AS homes,
        [corr(area, precio_millones), corr(bedrooms, precio_millones), corr(bathrooms, precio_millones)] AS figures
    FROM ${clean_listings}
)
