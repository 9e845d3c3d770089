-- The homes, each assigned to training or testing.
SELECT *,
    CASE WHEN row_number() OVER (ORDER BY md5(id), row_no) <= ceil(count(*) OVER () / 5)
        THEN 'test' ELSE 'train' END AS subset
FROM ${clean_listings}
