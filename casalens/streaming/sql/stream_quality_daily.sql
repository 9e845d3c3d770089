SELECT day, count(*) AS updates,
    count(*) FILTER (export_date > day + 1) AS late,
    count(*) FILTER (surface_total IS NULL AND surface_covered IS NULL) AS no_area,
    count(*) FILTER (operation_type = 'Venta' AND (price IS NULL OR price < 3e7 OR price > 5e9)) AS bad_price,
    count(*) FILTER (operation_type = 'Venta' AND price_period = 'Mensual') AS monthly_sales,
    count(*) FILTER (surface_covered > surface_total) AS covered_over_total
FROM (SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS day FROM ${distinct_updates})
GROUP BY day
