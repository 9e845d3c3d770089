SELECT *,
    CASE WHEN missing_pct >= 90 THEN 'high' WHEN missing_pct >= 20 THEN 'medium' ELSE 'low' END AS severity,
    row_number() OVER (ORDER BY missing DESC, column_name)::INT AS position
FROM ${column_gaps}
