SELECT count(*) AS n_rows, nullif(corr(area, price), 'NaN') AS correlation
FROM support_listings
WHERE area BETWEEN 20 AND 1000 AND price BETWEEN 3e7 AND 5e9 AND NOT isnan(area + price)
