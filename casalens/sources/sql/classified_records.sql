-- Each CSV record with its fields and whether it is a header, accepted or quarantined.
WITH split AS (
    SELECT *,
        regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS texts
    FROM export_records
), parsed AS (
    SELECT *,
        [CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN text END
            FOR text IN texts] AS fields
    FROM split
)
SELECT record_no, file_name, fields,
    CASE
        WHEN regexp_replace(record, '^\x{FEFF}', '') =
            'id,ad_type,start_date,end_date,created_on,lat,lon,l1,l2,l3,l4,l5,l6,rooms,bedrooms,bathrooms,'
            || 'surface_total,surface_covered,price,currency,price_period,title,description,property_type,'
            || 'operation_type' THEN 'header'
        WHEN well_quoted AND len(fields) = 25 AND fields[1] IS NOT NULL THEN 'accepted'
        ELSE 'quarantined'
    END AS status
FROM parsed
