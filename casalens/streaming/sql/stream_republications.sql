WITH sightings AS (
    SELECT 'export' AS source, row_no AS number, id, l3, l4, area, bedrooms, bathrooms, price
    FROM ${export_fates}
    WHERE failed IS NULL
    UNION ALL
    SELECT 'feed', update_id, id, l3, l4, area, bedrooms, bathrooms, price FROM ${usable_updates}
)
SELECT number AS update_id, id, first(id) OVER same AS original_id, first(source) OVER same AS found_in
FROM sightings
WINDOW same AS (PARTITION BY l3, l4, area, bedrooms, bathrooms, price ORDER BY source, number)
QUALIFY source = 'feed' AND id <> original_id
