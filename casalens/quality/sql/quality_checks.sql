WITH counts AS (
    SELECT * FROM (
        UNPIVOT (SELECT count(nullif(COLUMNS(* EXCLUDE (row_no, id)), false)) FROM ${checked_rows})
        ON COLUMNS(*) INTO NAME check_name VALUE affected
    )
    UNION ALL SELECT 'active', count(*) FROM listings WHERE starts_with(end_date, '9999')
    UNION ALL SELECT 'repeated_id', count(*) - count(DISTINCT id) FROM listings
    UNION ALL
    SELECT 'duplicate_row', (SELECT count(*) FROM listings) - count(*)
    FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM ${export_rows})
)
SELECT *, 100.0 * affected / nullif((SELECT count(*) FROM listings), 0) AS pct FROM counts
