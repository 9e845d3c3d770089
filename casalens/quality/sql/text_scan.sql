SELECT count(*) AS n_listings, count(*) FILTER (phone) AS with_phone, count(*) FILTER (hint) AS mentions_m2
FROM ${searched_rows}
