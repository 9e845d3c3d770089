SELECT count(*) AS n_rows, 25 AS n_columns, min(published) AS first_date, max(published) AS last_date,
    count(*) FILTER (published IS NULL) AS invalid_dates
FROM ${searched_rows}
