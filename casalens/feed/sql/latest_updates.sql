-- The update of each id that happened last.
SELECT DISTINCT ON (id) * EXCLUDE (changed_at, export_date)
FROM ${distinct_updates}
ORDER BY changed_at DESC, update_id DESC
