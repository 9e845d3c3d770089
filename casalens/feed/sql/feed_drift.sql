WITH sides AS (
    SELECT 1 AS exported, area, bedrooms, bathrooms, property_type, price, l3
    FROM ${export_fates} WHERE id_row = row_no
    UNION ALL
    SELECT 0, area, bedrooms, bathrooms, property_type, price, l3
    FROM ${usable_updates} WHERE update_id IN (SELECT update_id FROM ${latest_updates})
), sizes AS (
    SELECT count(*) FILTER (exported = 1) AS n_export, count(*) FILTER (exported = 0) AS n_feed FROM sides
), signed AS (
    SELECT *, (property_type = 'Casa')::DOUBLE AS es_casa, price / area AS precio_m2,
        (2 * exported - 1) / count(*) OVER (PARTITION BY exported) AS share
    FROM sides
), gaps AS (
    SELECT feature, abs(sum(share) OVER (PARTITION BY feature ORDER BY number)) AS gap
    FROM signed UNPIVOT (number FOR feature IN (area, bedrooms, bathrooms, es_casa, precio_m2))
    UNION ALL
    SELECT 'ciudad', sum(abs(share)) / 2
    FROM (SELECT sum(share) AS share FROM signed GROUP BY coalesce(l3, 'Sin dato'))
)
SELECT feature, (SELECT n_export FROM sizes) AS n_export, (SELECT n_feed FROM sizes) AS n_feed,
    CASE WHEN (SELECT least(n_export, n_feed) FROM sizes) > 0 THEN max(gap) END AS drift
FROM (SELECT unnest(['area', 'bedrooms', 'bathrooms', 'es_casa', 'precio_m2', 'ciudad']) AS feature)
LEFT JOIN gaps USING (feature)
GROUP BY feature
