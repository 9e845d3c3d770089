-- What the cleaning does with each row of the export.
WITH raw AS ${export_rows}
SELECT * FROM ${row_fates}
