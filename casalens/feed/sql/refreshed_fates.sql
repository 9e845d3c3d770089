-- What the cleaning does with each row of the export once the feed is applied to it.
WITH latest AS ${latest_updates}, raw AS (
    SELECT * FROM ${export_rows} WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL BY NAME
    SELECT listings.row_no, latest.* FROM listings JOIN latest USING (id)
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(row_no), 0) FROM listings) + row_number() OVER (ORDER BY update_id) AS row_no, *
    FROM latest
    WHERE id NOT IN (SELECT id FROM listings)
)
SELECT * FROM ${row_fates}
