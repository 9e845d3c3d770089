SELECT id, sum(size)::BIGINT AS copies, count(*) AS versions,
    min(earliest) AS first_row_no, max(latest) AS last_row_no
FROM (
    SELECT * EXCLUDE (row_no), count(*) AS size, min(row_no) AS earliest, max(row_no) AS latest
    FROM ${export_rows}
    GROUP BY ALL
)
GROUP BY id
HAVING copies > 1
