SELECT * EXCLUDE (title, description) FROM ${export_rows} ORDER BY row_no LIMIT 3
