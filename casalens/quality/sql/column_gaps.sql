-- Per export column, how many rows lack a value.
SELECT column_name, missing, 100.0 * missing / nullif((SELECT count(*) FROM listings), 0) AS missing_pct
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_no))) FROM ${export_rows})
    ON COLUMNS(*) INTO NAME column_name VALUE missing
)
