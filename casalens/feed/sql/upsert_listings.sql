SELECT * EXCLUDE (row_no), NULL::BIGINT AS update_id, 'kept' AS origin
FROM ${dedup_ids}
WHERE id NOT IN (SELECT id FROM listing_updates)
UNION ALL BY NAME
SELECT *, CASE WHEN id IN (SELECT id FROM listings) THEN 'updated' ELSE 'inserted' END AS origin
FROM ${latest_updates}
