SELECT count(DISTINCT ad_type) AS ad_type_values,
    100 * avg(coalesce(created_on = start_date, false)::INT) AS created_equals_start_pct,
    100 * avg((l5 IS NULL)::INT) AS l5_missing_pct,
    100 * avg((l6 IS NULL)::INT) AS l6_missing_pct,
    coalesce(list_sort(list(DISTINCT price_period) FILTER (price_period IS NOT NULL)), []) AS price_periods
FROM listings
