-- The raw export with its area, its valid publication date and what its free text holds.
SELECT *,
    coalesce(surface_total, surface_covered) AS area,
    operation_type = 'Venta' AND property_type IN ('Casa', 'Apartamento') AS home_sale,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
        THEN TRY_CAST(start_date AS DATE) END AS published,
    regexp_matches(text,
        '(^|\P{Nd})3\p{Nd}{2}[\t-\r\x{85}\p{Z}.-]?\p{Nd}{3}[\t-\r\x{85}\p{Z}.-]?\p{Nd}{4}(\P{Nd}|$)') AS phone,
    regexp_matches(text, '(?i)\p{Nd}{2,}[\t-\r\x{85}\p{Z}]*(m2|m²|mts2|metros cuadrados)') AS hint,
    TRY_CAST(regexp_extract(text,
        '(?i)(?:^|[^0-9.,])(\d{2,4})[\t-\r\x{85}\p{Z}]*(?:m2|m²|mts2|metros cuadrados)', 1) AS DOUBLE) AS text_area
FROM (SELECT *, concat(title, ' ', description) AS text FROM ${export_rows})
