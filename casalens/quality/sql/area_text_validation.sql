SELECT property_type, count(*) AS n_listings, count(text_area) AS with_mention,
    count(*) FILTER (abs(text_area - area) < 1) AS agreeing, median(abs(text_area - area)) AS median_error
FROM ${searched_rows}
WHERE home_sale AND area BETWEEN 20 AND 1000
GROUP BY ALL
