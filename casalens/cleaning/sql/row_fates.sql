-- The relation `raw` with the step that removes each row, null for a home, and the row kept in its place.
WITH by_id AS (
    SELECT *, CASE WHEN failed IS NULL THEN min(row_no) OVER (PARTITION BY failed, id) END AS id_row
    FROM ${judged_rows}
), by_property AS (
    SELECT *,
        CASE WHEN id_row = row_no THEN
            min(row_no) OVER (PARTITION BY id_row = row_no, l3, l4, area, bedrooms, bathrooms, price)
        END AS property_row
    FROM by_id
), limits AS (
    SELECT quantile_cont(price / area, 0.01) AS p1, quantile_cont(price / area, 0.99) AS p99
    FROM by_property
    WHERE property_row = row_no
)
SELECT *, (SELECT p1 FROM limits) AS low, (SELECT p99 FROM limits) AS high,
    CASE
        WHEN failed IS NOT NULL THEN failed
        WHEN id_row <> row_no THEN 11
        WHEN property_row <> row_no THEN 12
        WHEN price / area NOT BETWEEN (SELECT p1 FROM limits) AND (SELECT p99 FROM limits) THEN 13
    END AS step,
    nullif(coalesce(property_row, id_row), row_no) AS kept_row_no
FROM by_property
