WITH months AS (
    SELECT ciudad, date_trunc('month', start_date) AS first_day, count(*) AS avisos, median(precio_m2) / 1e6 AS m2
    FROM ${clean_listings}
    WHERE ciudad <> 'Sin dato' AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT later.ciudad, strftime(later.first_day, '%Y-%m') AS month, later.avisos, later.m2,
    100 * later.m2 / earlier.m2 AS price_index
FROM months AS later
LEFT JOIN months AS earlier
    ON earlier.ciudad = later.ciudad AND earlier.first_day + INTERVAL 1 MONTH = later.first_day
