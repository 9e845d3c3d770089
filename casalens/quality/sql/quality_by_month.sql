SELECT coalesce(l2, 'Sin dato') AS region,
    CASE WHEN published IS NULL THEN 'Sin dato' ELSE start_date[:7] END AS month,
    count(*) AS n_listings,
    count(*) FILTER (area IS NULL) AS no_area,
    count(*) FILTER (l3 IS NULL) AS no_city,
    count(*) FILTER (coalesce(price, 0) = 0) AS no_price,
    count(*) FILTER (operation_type = 'Venta' AND price_period = 'Mensual') AS monthly_sales
FROM ${searched_rows}
GROUP BY ALL
