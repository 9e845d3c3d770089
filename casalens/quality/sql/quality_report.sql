SELECT 'dataset' AS section, 'rows' AS metric, count(*)::DOUBLE AS value FROM listings
UNION ALL SELECT 'nulls', column_name, missing_pct FROM ${column_gaps} WHERE missing > 0
UNION ALL SELECT 'problems', check_name, affected FROM ${quality_checks}
UNION ALL SELECT 'text', unnest(['with_phone', 'mentions_m2']), unnest([with_phone, mentions_m2]) FROM ${text_scan}
UNION ALL
SELECT 'area', unnest(['universe', 'with_area', 'without_area', 'without_area_pct', 'recoverable']),
    unnest([universe, with_area, without_area, without_area_pct, recoverable])
FROM ${area_bottleneck}
