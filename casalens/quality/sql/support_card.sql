SELECT count(*) AS n_rows, 12 AS n_columns,
    100 * avg((area IS NULL OR isnan(area))::INT) AS area_missing_pct,
    100 * avg((stratum IS NULL)::INT) AS stratum_missing_pct
FROM support_listings
