SELECT id, CASE WHEN was.price IS NULL THEN 'added' WHEN now.price IS NULL THEN 'removed' ELSE 'changed' END AS change,
    was.price AS old_price, now.price AS new_price
FROM ${clean_listings} AS was
FULL JOIN (FROM ${refreshed_fates} WHERE step IS NULL) AS now USING (id)
WHERE was.price IS DISTINCT FROM now.price OR was.area <> now.area
    OR was.ciudad <> coalesce(now.l3, 'Sin dato') OR was.zona <> coalesce(now.l4, 'Sin dato')
    OR was.esta_activo <> coalesce(now.end_date LIKE '9999%', false)
