SELECT row_no, id, text_area, text_area BETWEEN 20 AND 1000 AS plausible
FROM ${searched_rows}
WHERE home_sale AND area IS NULL AND text_area IS NOT NULL
