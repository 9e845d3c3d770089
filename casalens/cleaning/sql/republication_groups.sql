SELECT arg_min(id, row_no) AS kept_id, l3, l4, area, bedrooms, bathrooms, price, count(*) AS advertisements,
    min(dates.start_date) AS first_date, max(dates.start_date) AS last_date
FROM ${export_fates} JOIN ${listing_lifetimes} AS dates USING (row_no)
WHERE step IS NULL OR step > 11
GROUP BY ALL
HAVING count(*) > 1
