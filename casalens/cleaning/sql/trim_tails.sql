SELECT count(*) AS n_before, min(low) AS p1, min(high) AS p99, count(*) FILTER (price / area < low) AS below,
    count(*) FILTER (price / area > high) AS above, count(*) FILTER (step IS NULL) AS kept
FROM ${export_fates}
WHERE step IS NULL OR step = 13
