SELECT row_no, opened AS start_date, closed AS end_date, esta_activo, (closed - opened)::INT AS dias_publicado
FROM (
    SELECT row_no, coalesce(end_date LIKE '9999%', false) AS esta_activo,
        CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
            THEN TRY_CAST(start_date AS DATE) END AS opened,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001' AND end_date < '9999'
            THEN TRY_CAST(end_date AS DATE) END AS closed
    FROM listings
)
