SELECT count(*) AS universe, count(area) AS with_area, count(*) FILTER (area IS NULL) AS without_area,
    100 * avg((area IS NULL)::INT) AS without_area_pct, count(*) FILTER (area IS NULL AND hint) AS recoverable
FROM ${searched_rows}
WHERE home_sale
