SELECT record_no, f[1] AS id, f[2] AS ad_type, f[3] AS start_date, f[4] AS end_date, f[5] AS created_on,
    n[6] AS lat, n[7] AS lon, f[8] AS l1, f[9] AS l2, f[10] AS l3, f[11] AS l4, f[12] AS l5, f[13] AS l6,
    n[14] AS rooms, n[15] AS bedrooms, n[16] AS bathrooms, n[17] AS surface_total, n[18] AS surface_covered,
    n[19] AS price, f[20] AS currency, f[21] AS price_period, f[22] AS title, f[23] AS description,
    f[24] AS property_type, f[25] AS operation_type
FROM (
    SELECT record_no, fields AS f,
        [CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(text AS DOUBLE) END FOR text IN fields] AS n
    FROM ${classified_records}
    WHERE status = 'accepted'
)
