SELECT file_name, count(*) AS records, count(*) FILTER (status = 'header') AS headers,
    count(*) FILTER (status = 'quarantined') AS quarantined, count(*) FILTER (status = 'accepted') AS accepted
FROM ${classified_records}
GROUP BY file_name
