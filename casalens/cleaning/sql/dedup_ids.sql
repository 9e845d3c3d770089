SELECT * FROM ${export_rows} WHERE row_no IN (SELECT min(row_no) FROM listings GROUP BY id)
